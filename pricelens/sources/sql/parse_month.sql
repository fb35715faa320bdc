-- needs: _series_fetch_once, _series_entries, _series_fetch_checks
SELECT e.data_text, CASE WHEN e.day IS NOT NULL THEN e.month_start END AS period,
       count(*) AS n_entries
FROM _series_entries e JOIN _series_fetch_checks k USING (fetch_id)
WHERE k.reason IS DISTINCT FROM 'failed' AND e.data_text IS NOT NULL
GROUP BY 1, 2
