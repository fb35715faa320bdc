-- needs: OBS
SELECT a.panel_id, a.year, a.close, a.n_months, a.n_months = 12 AS complete, t.target,
       t.target - t.tolerance AS band_low, t.target + t.tolerance AS band_high,
       CASE WHEN round(a.close, 9) < round(t.target - t.tolerance, 9) THEN 'below'
            WHEN round(a.close, 9) > round(t.target + t.tolerance, 9) THEN 'above' ELSE 'inside' END AS status
FROM (SELECT panel_id, year(period)::INT AS year, (product(1 + value / 100) - 1) * 100 AS close,
             count(*) AS n_months
      FROM _current_observations WHERE family = 'headline' GROUP BY 1, 2) a
JOIN rate_targets t ON t.target_year = a.year
