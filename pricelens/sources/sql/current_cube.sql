-- needs: CUBE
SELECT fetch_id, panel_id, variable_id, category_id, category_name, period, value, source_pos FROM _current_cube
