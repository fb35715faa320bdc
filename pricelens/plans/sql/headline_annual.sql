-- needs: OBS
SELECT panel_id, year, close, n_months,
       CASE WHEN round(close, 9) > 5 THEN 'high' WHEN round(close, 9) > 3 THEN 'medium' ELSE 'low' END AS band
FROM (SELECT panel_id, year(period)::INT AS year, (product(1 + value / 100) - 1) * 100 AS close,
             count(*) AS n_months
      FROM _current_observations WHERE family = 'headline' GROUP BY 1, 2)
