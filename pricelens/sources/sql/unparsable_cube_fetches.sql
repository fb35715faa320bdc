-- needs: _cube_fetch_once, _cube_cells
SELECT fetch_id, panel_id, fetched_at, landed_at, http_status FROM _cube_fetch_once
WHERE fetch_id NOT IN (SELECT DISTINCT fetch_id FROM _cube_cells)
