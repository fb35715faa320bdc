-- needs: OBS, _headline_c12, _headline_12m_rows
SELECT r.panel_id, year(r.period)::INT AS year, min(r.period) AS first_period, max(r.period) AS last_period,
       any_value(t.target) AS target, any_value(t.target - t.tolerance) AS band_low,
       any_value(t.target + t.tolerance) AS band_high
FROM _headline_12m_rows r JOIN rate_targets t ON t.target_year = year(r.period)
GROUP BY 1, 2
