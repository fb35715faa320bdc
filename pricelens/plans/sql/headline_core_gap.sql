-- needs: OBS, _headline_c12
WITH m AS (
  SELECT panel_id, period, median(value) AS rate FROM _current_observations
  WHERE family = 'core' GROUP BY 1, 2
), mc AS (
  SELECT panel_id, period, rate,
         CASE WHEN count(rate) OVER w = 12 THEN (product(1 + rate / 100) OVER w - 1) * 100 END AS c12
  FROM m WINDOW w AS (PARTITION BY panel_id ORDER BY period ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
)
SELECT h.panel_id, h.period, h.value AS headline_rate, mc.rate AS median_rate, h.value - mc.rate AS rate_gap,
       h.c12 AS headline_c12, mc.c12 AS median_c12, h.c12 - mc.c12 AS c12_gap
FROM _headline_c12 h JOIN mc USING (panel_id, period)
