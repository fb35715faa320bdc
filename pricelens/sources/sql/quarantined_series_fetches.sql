-- needs: _series_fetch_once, _series_entries, _series_fetch_checks
SELECT fetch_id, panel_id, code, fetched_at, landed_at, http_status, reason
FROM _series_fetch_checks WHERE reason IS NOT NULL
