-- needs: OBS
SELECT panel_id, series_id, period, value,
       CASE WHEN count(value) OVER w = 12 THEN (product(1 + value / 100) OVER w - 1) * 100 END AS c12
FROM _current_observations WHERE family <> 'diffusion'
WINDOW w AS (PARTITION BY panel_id, series_id ORDER BY period ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
