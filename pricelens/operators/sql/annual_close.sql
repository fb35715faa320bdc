-- needs: OBS
SELECT panel_id, series_id, year(period)::INT AS year, (product(1 + value / 100) - 1) * 100 AS close,
       count(*) AS n_months, max(period) AS last_period
FROM _current_observations WHERE family <> 'diffusion' GROUP BY 1, 2, 3
