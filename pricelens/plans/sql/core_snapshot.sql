-- needs: OBS, _core_metrics
WITH snap AS (
  SELECT panel_id, series_id,
         arg_max(value, period) FILTER (WHERE value IS NOT NULL) AS rate,
         max(period) FILTER (WHERE value IS NOT NULL) AS rate_period,
         arg_max(c12, period) FILTER (WHERE c12 IS NOT NULL) AS c12,
         max(period) FILTER (WHERE c12 IS NOT NULL) AS c12_period
  FROM _core_metrics GROUP BY 1, 2
), ma AS (
  SELECT panel_id, series_id, CASE WHEN count(*) = 3 THEN avg(value) END AS ma3
  FROM (SELECT * FROM _core_metrics WHERE value IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY panel_id, series_id ORDER BY period DESC) <= 3)
  GROUP BY 1, 2
)
SELECT s.panel_id, s.series_id,
       CASE WHEN s.series_id = 'median' THEN 'median of core measures' ELSE coalesce(c.description, '') END AS description,
       s.rate, s.rate_period, ma.ma3, s.c12, s.c12_period,
       CASE WHEN round(s.rate, 9) > 0.5 THEN 'high' WHEN round(s.rate, 9) > 0.3 THEN 'medium' ELSE 'low' END AS band
FROM snap s JOIN ma USING (panel_id, series_id) LEFT JOIN series_catalog c ON c.series_id = s.series_id
WHERE s.rate_period IS NOT NULL
