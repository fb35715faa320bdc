-- needs: OBS
SELECT m.panel_id, m.family, s.series_id, m.period, o.value
FROM (SELECT DISTINCT panel_id, family, period FROM _current_observations) m
JOIN (SELECT DISTINCT panel_id, family, series_id FROM _current_observations) s USING (panel_id, family)
LEFT JOIN _current_observations o
  ON o.panel_id = m.panel_id AND o.series_id = s.series_id AND o.period = m.period
