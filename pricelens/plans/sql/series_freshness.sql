-- needs: OBS
SELECT panel_id, series_id, last_period, max(last_period) OVER (PARTITION BY panel_id) AS panel_last_period,
       ((year(max(last_period) OVER (PARTITION BY panel_id)) - year(last_period)) * 12
        + month(max(last_period) OVER (PARTITION BY panel_id)) - month(last_period))::INT AS lag_months
FROM (SELECT panel_id, series_id, max(period) AS last_period FROM _current_observations GROUP BY 1, 2)
