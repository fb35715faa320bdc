-- needs: OBS
SELECT panel_id, series_id, max(period) AS period, arg_max(value, period) AS value, count(*) AS n_values
FROM _current_observations GROUP BY 1, 2
