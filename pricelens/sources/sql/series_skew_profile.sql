WITH landed AS (
  SELECT 'series_fetches' AS feed, panel_id, code, fetch_id, body FROM series_fetches
  UNION ALL SELECT 'cube_fetches', panel_id, table_code, fetch_id, body FROM cube_fetches
)
SELECT feed, panel_id, code, count(*) AS n_rows, count(DISTINCT fetch_id) AS n_fetches,
       sum(coalesce(strlen(body), 0)) AS body_bytes,
       sum(count(*)) OVER (PARTITION BY feed, panel_id) AS panel_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY feed) AS row_share
FROM landed GROUP BY feed, panel_id, code
