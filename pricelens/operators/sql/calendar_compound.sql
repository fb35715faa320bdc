-- needs: OBS
SELECT panel_id, series_id, period, value,
       (product(1 + value / 100) OVER (PARTITION BY panel_id, series_id, year(period)) - 1) * 100 AS cyear
FROM _current_observations WHERE family <> 'diffusion'
