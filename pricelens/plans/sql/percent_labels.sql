-- needs: OBS, _rolling
SELECT panel_id, series_id, period,
       CASE WHEN value IS NULL THEN '—' ELSE (CASE WHEN value > 0 THEN '+' ELSE '' END) || printf('%.2f', value) || '%' END AS value_label,
       CASE WHEN c12 IS NULL THEN '—' ELSE (CASE WHEN c12 > 0 THEN '+' ELSE '' END) || printf('%.2f', c12) || '%' END AS c12_label,
       CASE WHEN c12 IS NULL THEN '—' ELSE (CASE WHEN c12 > 0 THEN '+' ELSE '' END) || printf('%.4f', c12) || '%' END AS c12_label4
FROM _rolling
