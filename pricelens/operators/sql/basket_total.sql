-- needs: CUBE, _current_basket
WITH p AS (SELECT panel_id, max(period) AS period FROM _current_cube GROUP BY 1),
b AS (
  SELECT panel_id,
         count(*) FILTER (WHERE level = 'total') AS n_total,
         arg_min(contribution, (source_pos, weight_pos)) FILTER (WHERE level = 'total') AS total_row,
         count(*) FILTER (WHERE level = 'subitem') AS n_subitems,
         coalesce(sum(contribution) FILTER (WHERE level = 'subitem'), 0) AS subitem_sum
  FROM _current_basket GROUP BY 1)
SELECT p.panel_id, p.period,
       CASE WHEN coalesce(b.n_total, 0) > 0 THEN b.total_row ELSE coalesce(b.subitem_sum, 0.0) END AS total,
       CASE WHEN coalesce(b.n_total, 0) > 0 THEN 'total_row' ELSE 'subitems' END AS total_source,
       coalesce(b.n_subitems, 0) AS n_subitems, coalesce(b.subitem_sum, 0.0) AS subitem_sum
FROM p LEFT JOIN b USING (panel_id)
