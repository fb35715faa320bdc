-- block: baskets of every period of the current cube (needs: CUBE)
SELECT r.panel_id, r.period, r.category_name,
       CASE WHEN regexp_replace(r.category_name, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') = 'Índice geral' THEN 'total'
            ELSE CASE length(regexp_extract(regexp_replace(r.category_name, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'), '^([0-9]+)\.', 1))
                 WHEN 1 THEN 'group' WHEN 2 THEN 'subgroup' WHEN 4 THEN 'item' WHEN 7 THEN 'subitem'
                 ELSE 'other' END END AS level,
       r.value AS rate, w.value AS weight, w.value / 100 * r.value AS contribution,
       r.source_pos, w.source_pos AS weight_pos
FROM _current_cube r JOIN _current_cube w
  ON r.panel_id = w.panel_id AND r.period = w.period AND r.category_name = w.category_name
WHERE r.variable_id = '63' AND w.variable_id = '66' AND r.value IS NOT NULL AND w.value IS NOT NULL
