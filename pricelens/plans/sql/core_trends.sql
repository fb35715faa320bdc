-- needs: OBS, _core_metrics
WITH long AS (
  SELECT panel_id, series_id, period, 'rate' AS metric, value FROM _core_metrics
  UNION ALL SELECT panel_id, series_id, period, 'c12', c12 FROM _core_metrics
  UNION ALL SELECT panel_id, series_id, period, 'cyear', cyear FROM _core_metrics
), kept AS (
  SELECT * FROM long WHERE value IS NOT NULL
  QUALIFY dense_rank() OVER (PARTITION BY panel_id, metric ORDER BY period DESC)
          <= CASE WHEN metric = 'cyear' THEN 48 ELSE 36 END
), h AS (
  SELECT panel_id, series_id, period, value,
         CASE WHEN count(value) OVER w = 12 THEN (product(1 + value / 100) OVER w - 1) * 100 END AS c12,
         (product(1 + value / 100) OVER (PARTITION BY panel_id, series_id, year(period)) - 1) * 100 AS cyear
  FROM _current_observations WHERE family = 'headline'
  WINDOW w AS (PARTITION BY panel_id, series_id ORDER BY period ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
), hl AS (
  SELECT * FROM (
    SELECT panel_id, series_id, period, 'rate' AS metric, value FROM h
    UNION ALL SELECT panel_id, series_id, period, 'c12', c12 FROM h
    UNION ALL SELECT panel_id, series_id, period, 'cyear', cyear FROM h)
  WHERE value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY panel_id, metric ORDER BY period DESC)
          <= CASE WHEN metric = 'cyear' THEN 48 ELSE 36 END
)
SELECT panel_id, metric, CASE WHEN series_id = 'median' THEN 'median' ELSE 'core' END AS role,
       series_id, period, value,
       CASE WHEN count(value) OVER w = 3 THEN avg(value) OVER w END AS ma3
FROM kept
WINDOW w AS (PARTITION BY panel_id, metric, series_id ORDER BY period ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
UNION ALL
SELECT panel_id, metric, 'headline', series_id, period, value, NULL FROM hl
