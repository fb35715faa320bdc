-- needs: _series_fetch_once, _series_entries, _series_fetch_checks, _series_rows
SELECT fetch_id, panel_id, code, fetched_at, period, value FROM _series_rows
