-- block: observations of each source's newest fetch (needs: _series_fetch_once, _series_entries, _series_fetch_checks, _series_rows, _series_heads)
SELECT r.panel_id, c.series_id, c.family, r.code, r.period, r.value
FROM _series_rows r
JOIN _series_heads h USING (fetch_id)
JOIN series_catalog c ON c.code = r.code
