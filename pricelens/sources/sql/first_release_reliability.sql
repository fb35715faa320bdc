-- needs: _series_fetch_once, _series_entries, _series_fetch_checks, _series_rows
WITH r AS (
  SELECT r.*, c.series_id, min((r.fetched_at, r.fetch_id)) OVER (PARTITION BY r.panel_id, r.code) AS opening
  FROM _series_rows r JOIN series_catalog c ON c.code = r.code
), m AS (
  SELECT series_id, arg_min(value, (fetched_at, fetch_id)) AS first, arg_max(value, (fetched_at, fetch_id)) AS final
  FROM r GROUP BY series_id, panel_id, period HAVING min((fetched_at, fetch_id)) > any_value(opening)
)
SELECT series_id, count(*) AS n_months, count(*) FILTER (WHERE final <> first) AS n_revised,
       round(avg(final - first), 9) AS mean_revision, round(avg(abs(final - first)), 9) AS mean_abs_revision,
       round(max(abs(final - first)), 9) AS max_abs_revision
FROM m GROUP BY 1
