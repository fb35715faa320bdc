-- needs: OBS
SELECT panel_id, series_id, family, period, value FROM _current_observations WHERE family = 'core'
UNION ALL
SELECT panel_id, 'median', 'core', period, median(value)
FROM _current_observations WHERE family = 'core' GROUP BY panel_id, period
