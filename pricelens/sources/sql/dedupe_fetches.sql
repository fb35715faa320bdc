-- needs: _series_fetch_once
SELECT fetch_id, panel_id, code, fetched_at, landed_at, http_status, body FROM _series_fetch_once
