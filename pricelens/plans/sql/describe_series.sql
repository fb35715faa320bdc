-- needs: OBS
SELECT DISTINCT o.panel_id, o.series_id, c.family, c.ordinal, coalesce(c.description, '') AS description
FROM _current_observations o JOIN series_catalog c USING (series_id)
