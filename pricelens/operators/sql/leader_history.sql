-- needs: OBS
SELECT panel_id, family, period,
       arg_max(series_id, (round(value, 9), -ordinal)) AS series_id,
       arg_max(value, (round(value, 9), -ordinal)) AS value,
       count(*) AS n_candidates
FROM _current_observations JOIN series_catalog USING (series_id, family, code)
WHERE family IN ('classification', 'core')
GROUP BY 1, 2, 3
