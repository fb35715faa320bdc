-- needs: _series_fetch_once, _series_entries, _series_fetch_checks, _series_rows
WITH usable AS (
  SELECT fetch_id, panel_id, code, fetched_at,
         lag(fetch_id) OVER (PARTITION BY panel_id, code ORDER BY fetched_at, fetch_id) AS prev_fetch_id
  FROM _series_fetch_checks WHERE reason IS NULL
)
SELECT u.panel_id, u.code, cur.period, u.fetch_id, u.fetched_at, u.prev_fetch_id,
       prev.value AS old_value, cur.value AS new_value, cur.value - prev.value AS revision
FROM usable u
JOIN _series_rows cur ON cur.fetch_id = u.fetch_id
JOIN _series_rows prev ON prev.fetch_id = u.prev_fetch_id AND prev.period = cur.period
WHERE prev.value <> cur.value
