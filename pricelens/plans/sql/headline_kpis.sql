-- needs: OBS, _headline_c12
WITH h AS (
  SELECT *, row_number() OVER (PARTITION BY panel_id ORDER BY period DESC) AS n,
         year(max(period) OVER (PARTITION BY panel_id)) AS last_year
  FROM _headline_c12
), cards AS (
  SELECT panel_id, max(period) AS period,
         max(value) FILTER (WHERE n = 1) AS rate, max(value) FILTER (WHERE n = 2) AS prev_rate,
         max(c12) FILTER (WHERE n = 1) AS c12, max(c12) FILTER (WHERE n = 2) AS prev_c12,
         (product(1 + value / 100) FILTER (WHERE year(period) = last_year) - 1) * 100 AS cyear,
         any_value(last_year)::INT AS cyear_year
  FROM h GROUP BY panel_id
), d AS (
  SELECT panel_id, max(value) FILTER (WHERE n = 1) AS diffusion, max(period) AS diffusion_period,
         max(value) FILTER (WHERE n = 2) AS prev
  FROM (SELECT *, row_number() OVER (PARTITION BY panel_id ORDER BY period DESC) AS n
        FROM _current_observations WHERE family = 'diffusion')
  GROUP BY panel_id
)
SELECT c.panel_id, period, rate, prev_rate, rate - prev_rate AS rate_change,
       CASE WHEN round(rate - prev_rate, 9) > 0 THEN 'up' WHEN round(rate - prev_rate, 9) < 0 THEN 'down' ELSE 'flat' END AS rate_direction,
       CASE WHEN round(rate, 9) > 0.5 THEN 'medium' ELSE 'low' END AS rate_band,
       c12, prev_c12, c12 - prev_c12 AS c12_change,
       CASE WHEN round(c12 - prev_c12, 9) > 0 THEN 'up' WHEN round(c12 - prev_c12, 9) < 0 THEN 'down' ELSE 'flat' END AS c12_direction,
       CASE WHEN round(c12, 9) > 6 THEN 'high' ELSE 'low' END AS c12_band,
       cyear, cyear_year, diffusion, diffusion_period,
       coalesce(diffusion - prev, 0.0) AS diffusion_change,
       CASE WHEN round(coalesce(diffusion - prev, 0), 9) > 0 THEN 'up'
            WHEN round(coalesce(diffusion - prev, 0), 9) < 0 THEN 'down' ELSE 'flat' END AS diffusion_direction
FROM cards c LEFT JOIN d USING (panel_id)
