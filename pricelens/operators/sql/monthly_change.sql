-- needs: OBS
SELECT panel_id, series_id, period, value, change,
       CASE WHEN round(change, 9) > 0 THEN 'up' WHEN round(change, 9) < 0 THEN 'down' ELSE 'flat' END AS direction
FROM (SELECT *, value - lag(value) OVER (PARTITION BY panel_id, series_id ORDER BY period) AS change
      FROM _current_observations)
