-- needs: OBS
SELECT panel_id, series_id, family, code, period, value FROM _current_observations
