-- block: the 48 latest non-null 12-month headline rates with their average (needs: OBS, _headline_c12)
SELECT panel_id, period, c12,
       CASE WHEN count(c12) OVER w = 3 THEN avg(c12) OVER w END AS ma3
FROM (SELECT * FROM _headline_c12 WHERE c12 IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY panel_id ORDER BY period DESC) <= 48)
WINDOW w AS (PARTITION BY panel_id ORDER BY period ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
