-- needs: CUBE
SELECT r.panel_id, r.period, r.category_name, r.value AS rate, w.value AS weight,
       r.source_pos AS rate_pos, w.source_pos AS weight_pos
FROM _current_cube r JOIN _current_cube w
  ON r.panel_id = w.panel_id AND r.period IS NOT DISTINCT FROM w.period AND r.category_name = w.category_name
WHERE r.variable_id = '63' AND w.variable_id = '66'
