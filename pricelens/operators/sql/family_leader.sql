-- needs: OBS
SELECT panel_id, family, period,
       arg_max(series_id, (round(value, 9), -ordinal)) AS series_id,
       arg_max(value, (round(value, 9), -ordinal)) AS value,
       count(*) AS n_candidates
FROM (SELECT o.*, c.ordinal FROM _current_observations o JOIN series_catalog c USING (series_id, family, code)
      QUALIFY period = max(period) OVER (PARTITION BY panel_id, family))
GROUP BY 1, 2, 3
