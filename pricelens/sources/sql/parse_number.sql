-- needs: _cube_fetch_once, _cube_cells, _cube_rows
SELECT value_text, any_value(value) AS value, count(*) AS n_cells FROM _cube_rows GROUP BY value_text
