-- needs: CUBE, _current_basket
WITH panels AS (
  SELECT panel_id, any_value(period) AS period,
         arg_min(contribution, (source_pos, weight_pos)) FILTER (WHERE level = 'total') AS total_row_contribution
  FROM _current_basket GROUP BY 1
), levels AS (SELECT unnest(['group', 'subgroup', 'item', 'subitem']) AS level),
sums AS (
  SELECT panel_id, level, count(*) AS n, sum(weight) AS ws, sum(contribution) AS cs
  FROM _current_basket GROUP BY 1, 2)
SELECT p.panel_id, p.period, l.level, coalesce(s.n, 0) AS n_categories, coalesce(s.ws, 0.0) AS weight_sum,
       coalesce(s.cs, 0.0) AS contribution_sum, p.total_row_contribution,
       coalesce(s.cs, 0.0) - p.total_row_contribution AS gap
FROM panels p CROSS JOIN levels l LEFT JOIN sums s ON s.panel_id = p.panel_id AND s.level = l.level
