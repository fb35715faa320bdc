-- needs: OBS
SELECT panel_id, series_id, period, value,
       CASE WHEN count(value) OVER w = 3 THEN avg(value) OVER w END AS ma3
FROM _current_observations
WINDOW w AS (PARTITION BY panel_id, series_id ORDER BY period ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
