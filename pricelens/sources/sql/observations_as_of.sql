-- needs: _series_fetch_once, _series_entries, _series_fetch_checks, _series_rows
SELECT r.panel_id, c.series_id, c.family, r.code, r.period, r.value
FROM _series_rows r
JOIN (SELECT fetch_id FROM _series_fetch_once
      WHERE landed_at <= TIMESTAMPTZ '2025-06-30 23:59:59+00'
      QUALIFY row_number() OVER (PARTITION BY panel_id, code
                                 ORDER BY fetched_at DESC, fetch_id DESC) = 1) h USING (fetch_id)
JOIN series_catalog c ON c.code = r.code
