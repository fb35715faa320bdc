-- block: every landed flat-series fetch once
SELECT DISTINCT ON (fetch_id) fetch_id, panel_id, code, fetched_at, landed_at, http_status, body
FROM series_fetches ORDER BY fetch_id
