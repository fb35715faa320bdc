-- needs: OBS
SELECT panel_id, period, value,
       CASE WHEN count(value) OVER w = 3 THEN avg(value) OVER w END AS ma3, 50.0 AS reference_level
FROM (SELECT * FROM _current_observations WHERE family = 'diffusion'
      QUALIFY row_number() OVER (PARTITION BY panel_id ORDER BY period DESC) <= 60)
WINDOW w AS (PARTITION BY panel_id ORDER BY period ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
