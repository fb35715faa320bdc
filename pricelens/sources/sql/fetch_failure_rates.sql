-- needs: _series_fetch_once, _series_entries, _series_fetch_checks
SELECT panel_id, date_trunc('month', timezone('UTC', fetched_at))::DATE AS month,
       count(*) AS n_fetches,
       count(*) FILTER (WHERE http_status IS NULL) AS n_timeouts,
       count(*) FILTER (WHERE http_status IS NOT NULL AND http_status <> 200) AS n_http_errors,
       count(*) FILTER (WHERE reason IS NOT NULL) AS n_unusable,
       count(*) FILTER (WHERE reason IS NOT NULL) / count(*) AS unusable_share
FROM _series_fetch_checks GROUP BY 1, 2
