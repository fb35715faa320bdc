-- needs: _cube_fetch_once, _cube_cells, _cube_rows
SELECT fetch_id, panel_id, variable_id, category_id, category_name, period, value, source_pos FROM _cube_rows
WHERE variable_id IN ('63', '66') AND period BETWEEN DATE '2026-03-01' AND DATE '2026-06-01'
