-- needs: OBS
SELECT * FROM (
  SELECT panel_id, family, series_id, period, value,
         dense_rank() OVER (PARTITION BY panel_id, family ORDER BY period DESC)::INT AS months_back
  FROM _current_observations) WHERE months_back <= 36
