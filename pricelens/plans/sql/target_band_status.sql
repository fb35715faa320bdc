-- needs: OBS, _headline_c12
SELECT h.panel_id, h.period, h.c12, t.target, t.target - t.tolerance AS band_low,
       t.target + t.tolerance AS band_high,
       CASE WHEN round(h.c12, 9) < round(t.target - t.tolerance, 9) THEN 'below'
            WHEN round(h.c12, 9) > round(t.target + t.tolerance, 9) THEN 'above' ELSE 'inside' END AS status
FROM _headline_c12 h JOIN rate_targets t ON t.target_year = year(h.period)
WHERE h.c12 IS NOT NULL
