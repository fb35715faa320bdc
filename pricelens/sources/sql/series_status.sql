-- needs: _series_fetch_once, _series_entries, _series_fetch_checks, _series_heads
WITH expected AS (
  SELECT p.panel_id, c.code, c.series_id
  FROM (SELECT DISTINCT panel_id FROM _series_fetch_once) p CROSS JOIN series_catalog c
), heads AS (
  SELECT h.panel_id, h.code, h.fetch_id, h.fetched_at, k.reason, k.n_dropped, k.n_kept, k.max_period
  FROM _series_heads h JOIN _series_fetch_checks k USING (fetch_id)
), joined AS (
  SELECT coalesce(e.panel_id, h.panel_id) AS panel_id, coalesce(e.code, h.code) AS code,
         e.series_id,
         CASE WHEN e.code IS NULL THEN 'unlisted' WHEN h.fetch_id IS NULL THEN 'missing'
              ELSE coalesce(h.reason, 'ok') END AS status,
         h.fetch_id, h.fetched_at, h.n_kept, h.n_dropped, h.max_period
  FROM expected e FULL OUTER JOIN heads h ON e.panel_id = h.panel_id AND e.code = h.code
)
SELECT panel_id, code, series_id, status, fetch_id, fetched_at,
       CASE WHEN status = 'ok' THEN n_kept ELSE 0 END::BIGINT AS n_values,
       n_dropped::BIGINT AS n_dropped,
       CASE WHEN status = 'ok' THEN max_period END AS last_period
FROM joined
