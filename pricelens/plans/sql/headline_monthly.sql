-- needs: OBS
SELECT panel_id, period, value AS rate,
       CASE WHEN count(value) OVER w = 3 THEN avg(value) OVER w END AS ma3,
       CASE WHEN round(value, 9) > 0 THEN 'high' ELSE 'low' END AS sign_band
FROM (SELECT * FROM _current_observations WHERE family = 'headline'
      QUALIFY row_number() OVER (PARTITION BY panel_id ORDER BY period DESC) <= 36)
WINDOW w AS (PARTITION BY panel_id ORDER BY period ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
