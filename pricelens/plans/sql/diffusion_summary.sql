-- needs: OBS
SELECT panel_id, max(period) AS current_period, max(value) FILTER (WHERE n = 1) AS current,
       CASE WHEN count(*) FILTER (WHERE n <= 3) = 3 THEN avg(value) FILTER (WHERE n <= 3) END AS ma3,
       avg(value) FILTER (WHERE n <= 12) AS mean12, count(*) AS n_values
FROM (SELECT *, row_number() OVER (PARTITION BY panel_id ORDER BY period DESC) AS n
      FROM _current_observations WHERE family = 'diffusion')
GROUP BY panel_id
