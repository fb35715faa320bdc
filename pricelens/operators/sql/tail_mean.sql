-- needs: OBS
SELECT panel_id, series_id, avg(value) AS mean, count(*) AS n_used, min(period) AS first_period
FROM (SELECT * FROM _current_observations
      QUALIFY row_number() OVER (PARTITION BY panel_id, series_id ORDER BY period DESC) <= 12)
GROUP BY 1, 2
