-- needs: OBS, _rolling
SELECT panel_id, series_id, period,
       CASE WHEN round(value, 9) > 0.5 THEN 'medium' ELSE 'low' END AS kpi_monthly,
       CASE WHEN round(value, 9) > 0 THEN 'high' ELSE 'low' END AS sign,
       CASE WHEN round(value, 9) > 0.5 THEN 'high' WHEN round(value, 9) > 0.3 THEN 'medium' ELSE 'low' END AS monthly,
       CASE WHEN round(value, 9) > 0.5 THEN 'high' WHEN round(value, 9) > 0 THEN 'medium' ELSE 'low' END AS class_monthly,
       CASE WHEN round(c12, 9) > 6 THEN 'high' ELSE 'low' END AS kpi_12m,
       CASE WHEN round(c12, 9) > 6 THEN 'high' WHEN round(c12, 9) > 3 THEN 'medium' ELSE 'low' END AS class_12m
FROM _rolling
