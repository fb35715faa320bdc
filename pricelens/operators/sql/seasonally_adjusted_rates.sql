-- needs: OBS
WITH o AS (SELECT panel_id, series_id, period, value FROM _current_observations WHERE family <> 'diffusion'),
t AS (
  SELECT o.panel_id, o.series_id, o.period, o.value - (
           sum(n.value) FILTER (WHERE n.period < o.period + INTERVAL 6 MONTH) / 12
           + sum(n.value) FILTER (WHERE n.period > o.period - INTERVAL 6 MONTH) / 12) / 2 AS gap
  FROM o JOIN o n ON n.panel_id = o.panel_id AND n.series_id = o.series_id
   AND n.period BETWEEN o.period - INTERVAL 6 MONTH AND o.period + INTERVAL 6 MONTH
  GROUP BY o.panel_id, o.series_id, o.period, o.value HAVING count(*) = 13
), f AS (SELECT panel_id, series_id, month(period) AS m, avg(gap) AS factor FROM t GROUP BY 1, 2, 3),
s AS (
  SELECT panel_id, series_id, m, factor - avg(factor) OVER (PARTITION BY panel_id, series_id) AS seasonal
  FROM f QUALIFY count(*) OVER (PARTITION BY panel_id, series_id) = 12
), a AS (
  SELECT o.*, s.seasonal, o.value - s.seasonal AS adjusted
  FROM o LEFT JOIN s ON s.panel_id = o.panel_id AND s.series_id = o.series_id AND s.m = month(o.period)
)
SELECT a.panel_id, a.series_id, a.period, a.value, a.seasonal, a.adjusted,
       (power((1 + a.adjusted / 100) * (1 + b.adjusted / 100) * (1 + c.adjusted / 100), 4) - 1) * 100 AS annualised
FROM a
LEFT JOIN a b ON b.panel_id = a.panel_id AND b.series_id = a.series_id AND b.period = a.period - INTERVAL 1 MONTH
LEFT JOIN a c ON c.panel_id = a.panel_id AND c.series_id = a.series_id AND c.period = a.period - INTERVAL 2 MONTH
