-- block: newest fetch of each source (needs: _series_fetch_once)
SELECT * FROM _series_fetch_once
QUALIFY row_number() OVER (PARTITION BY panel_id, code ORDER BY fetched_at DESC, fetch_id DESC) = 1
