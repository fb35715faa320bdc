-- needs: OBS, _classification_metrics, _classification_leader
WITH snap AS (
  SELECT panel_id, series_id,
         arg_max(value, period) FILTER (WHERE value IS NOT NULL) AS rate,
         max(period) FILTER (WHERE value IS NOT NULL) AS rate_period,
         arg_max(c12, period) FILTER (WHERE c12 IS NOT NULL) AS c12,
         max(period) FILTER (WHERE c12 IS NOT NULL) AS c12_period,
         arg_max(cyear, period) FILTER (WHERE value IS NOT NULL) AS cyear
  FROM _classification_metrics GROUP BY 1, 2
), ma AS (
  SELECT panel_id, series_id, CASE WHEN count(*) = 3 THEN avg(value) END AS ma3
  FROM (SELECT * FROM _current_observations WHERE family = 'classification'
        QUALIFY row_number() OVER (PARTITION BY panel_id, series_id ORDER BY period DESC) <= 3)
  GROUP BY 1, 2
)
SELECT s.panel_id, s.series_id, s.rate, s.rate_period, ma.ma3, s.c12, s.c12_period, s.cyear,
       CASE WHEN round(s.rate, 9) > 0.5 THEN 'high' WHEN round(s.rate, 9) > 0 THEN 'medium' ELSE 'low' END AS rate_band,
       CASE WHEN round(s.c12, 9) > 6 THEN 'high' WHEN round(s.c12, 9) > 3 THEN 'medium' ELSE 'low' END AS c12_band,
       coalesce(s.series_id = l.leader, false) AS is_leader
FROM snap s JOIN ma USING (panel_id, series_id) LEFT JOIN _classification_leader l USING (panel_id)
