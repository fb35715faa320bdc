-- needs: OBS
SELECT * FROM (
  SELECT panel_id, series_id,
         row_number() OVER (PARTITION BY panel_id, series_id ORDER BY period DESC)::INT AS position,
         period, value
  FROM _current_observations) WHERE position <= 36
