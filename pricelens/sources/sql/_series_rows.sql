-- block: typed rows of usable fetches (needs: _series_fetch_once, _series_entries, _series_fetch_checks)
SELECT k.fetch_id, k.panel_id, k.code, k.fetched_at, e.month_start AS period, e.value
FROM _series_fetch_checks k JOIN _series_entries e USING (fetch_id)
WHERE k.reason IS NULL AND e.value IS NOT NULL
