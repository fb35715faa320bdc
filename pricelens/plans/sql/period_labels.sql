-- needs: OBS
SELECT DISTINCT period, strftime(period, '%Y-%m') AS label_iso, strftime(period, '%Y%m') AS label_compact,
       strftime(period, '%m/%Y') AS label_slash, year(period)::INT AS year
FROM _current_observations
