-- block: ranking of a basket with totals, for every period it holds (needs: _basket_for_ranking)
WITH t AS (
  SELECT *,
         count(*) FILTER (WHERE level = 'total') OVER pp AS n_total,
         arg_min(contribution, (source_pos, weight_pos)) FILTER (WHERE level = 'total') OVER pp AS total_row,
         coalesce(sum(contribution) FILTER (WHERE level = 'subitem') OVER pp, 0) AS subitem_sum
  FROM _basket_for_ranking WINDOW pp AS (PARTITION BY panel_id, period)
), r AS (
  SELECT *, CASE WHEN n_total > 0 THEN total_row ELSE subitem_sum END AS total,
         CASE WHEN n_total > 0 THEN 'total_row' ELSE 'subitems' END AS total_source,
         row_number() OVER (PARTITION BY panel_id, period, level
                            ORDER BY round(contribution, 9) DESC, source_pos, weight_pos) AS rank
  FROM t WHERE level IN ('group', 'subgroup', 'item', 'subitem')
), k AS (
  SELECT *, max(contribution) OVER (PARTITION BY panel_id, period, level) AS largest
  FROM r WHERE rank <= CASE WHEN level = 'group' THEN 9 ELSE 10 END
)
SELECT panel_id, period, level, rank::INT AS rank, category_name, weight, rate, contribution,
       CASE WHEN round(total, 9) <> 0 THEN contribution / abs(total) * 100 END AS share,
       CASE WHEN round(contribution, 9) > 0.1 THEN 'high' WHEN round(contribution, 9) > 0.04 THEN 'medium'
            ELSE 'low' END AS band,
       CASE WHEN round(largest, 9) > 0 THEN trunc(round(contribution / largest * 90, 9))::INT ELSE 0 END
         AS relative_size,
       total, total_source
FROM k
