-- needs: OBS, _classification_metrics, _classification_leader
WITH long AS (
  SELECT panel_id, series_id, period, 'rate' AS metric, value FROM _classification_metrics
  UNION ALL SELECT panel_id, series_id, period, 'c12', c12 FROM _classification_metrics
  UNION ALL SELECT panel_id, series_id, period, 'cyear', cyear FROM _classification_metrics
), kept AS (
  SELECT * FROM long WHERE value IS NOT NULL
  QUALIFY dense_rank() OVER (PARTITION BY panel_id, metric ORDER BY period DESC) <= 36
)
SELECT k.panel_id, k.metric, k.series_id, k.period, k.value,
       CASE WHEN count(k.value) OVER w = 3 THEN avg(k.value) OVER w END AS ma3,
       coalesce(k.series_id = l.leader, false) AS is_leader
FROM kept k LEFT JOIN _classification_leader l USING (panel_id)
WINDOW w AS (PARTITION BY k.panel_id, k.metric, k.series_id ORDER BY k.period ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
