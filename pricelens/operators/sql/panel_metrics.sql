-- needs: OBS
WITH cells AS (
  SELECT m.panel_id, m.family, s.series_id, m.period, o.value
  FROM (SELECT DISTINCT panel_id, family, period FROM _current_observations) m
  JOIN (SELECT DISTINCT panel_id, family, series_id FROM _current_observations) s USING (panel_id, family)
  LEFT JOIN _current_observations o
    ON o.panel_id = m.panel_id AND o.series_id = s.series_id AND o.period = m.period
  WHERE m.family <> 'diffusion'
)
SELECT panel_id, family, series_id, period, value,
       CASE WHEN count(value) OVER w = 12 THEN (product(1 + value / 100) OVER w - 1) * 100 END AS c12,
       CASE WHEN value IS NOT NULL THEN
         (product(1 + value / 100) OVER (PARTITION BY panel_id, series_id, year(period)) - 1) * 100 END AS cyear
FROM cells
WINDOW w AS (PARTITION BY panel_id, series_id ORDER BY period ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
