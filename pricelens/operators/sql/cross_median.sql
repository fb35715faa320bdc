-- needs: OBS
SELECT panel_id, family, period, median(value) AS median, count(value) AS n_series
FROM _current_observations GROUP BY 1, 2, 3
