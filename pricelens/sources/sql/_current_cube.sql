-- block: rate and weight rows of each panel's newest cube fetch (needs: _cube_fetch_once, _cube_cells, _cube_rows)
SELECT r.* FROM _cube_rows r
JOIN (SELECT fetch_id FROM _cube_fetch_once
      QUALIFY row_number() OVER (PARTITION BY panel_id ORDER BY fetched_at DESC, fetch_id DESC) = 1) h
  USING (fetch_id)
WHERE r.variable_id IN ('63', '66')
