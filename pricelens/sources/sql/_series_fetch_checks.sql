-- block: per fetch, why it gives no rows (null reason when usable) (needs: _series_fetch_once, _series_entries)
SELECT f.fetch_id, f.panel_id, f.code, f.fetched_at, f.landed_at, f.http_status,
       CASE WHEN NOT (coalesce((CASE WHEN json_valid(f.body) THEN json_type(f.body) END) = 'ARRAY', false))
                 OR coalesce(s.n_non_object, 0) > 0 THEN 'failed'
            WHEN coalesce(s.n_bad_date, 0) > 0 THEN 'bad_date'
            WHEN coalesce(s.n_kept, 0) <> coalesce(s.n_kept_months, 0) THEN 'duplicate_month'
            WHEN coalesce(s.n_kept, 0) = 0 THEN 'empty' END AS reason,
       CASE WHEN NOT (coalesce((CASE WHEN json_valid(f.body) THEN json_type(f.body) END) = 'ARRAY', false))
                 OR coalesce(s.n_non_object, 0) > 0 THEN 0
            ELSE coalesce(s.n_entries, 0) - coalesce(s.n_kept, 0) END AS n_dropped,
       coalesce(s.n_kept, 0) AS n_kept,
       s.max_period
FROM _series_fetch_once f
LEFT JOIN (
  SELECT fetch_id,
         count(*) AS n_entries,
         count(*) FILTER (WHERE NOT is_object) AS n_non_object,
         count(*) FILTER (WHERE day IS NULL) AS n_bad_date,
         count(*) FILTER (WHERE value IS NOT NULL) AS n_kept,
         count(DISTINCT month_start) FILTER (WHERE value IS NOT NULL) AS n_kept_months,
         max(month_start) FILTER (WHERE value IS NOT NULL) AS max_period
  FROM _series_entries GROUP BY fetch_id
) s USING (fetch_id)
