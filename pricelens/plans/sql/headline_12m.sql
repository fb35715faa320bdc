-- needs: OBS, _headline_c12, _headline_12m_rows
SELECT r.panel_id, r.period, r.c12, r.ma3, t.target,
       t.target - t.tolerance AS band_low, t.target + t.tolerance AS band_high
FROM _headline_12m_rows r LEFT JOIN rate_targets t ON t.target_year = year(r.period)
