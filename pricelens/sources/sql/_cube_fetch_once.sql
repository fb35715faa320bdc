-- block: every landed cube fetch once
SELECT DISTINCT ON (fetch_id) fetch_id, panel_id, fetched_at, landed_at, http_status, body
FROM cube_fetches ORDER BY fetch_id
