-- needs: _series_fetch_once, _series_entries, _series_fetch_checks, _series_rows
SELECT r.panel_id, c.series_id, r.period, r.value, r.fetch_id, r.fetched_at
FROM _series_rows r JOIN series_catalog c ON c.code = r.code
QUALIFY row_number() OVER (PARTITION BY r.panel_id, c.series_id, r.period
                           ORDER BY r.fetched_at DESC, r.fetch_id DESC) = 1
