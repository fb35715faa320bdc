-- block: leading classification series of each panel's last month (needs: OBS)
SELECT panel_id, arg_max(series_id, (round(value, 9), -ordinal)) AS leader
FROM (SELECT o.panel_id, o.series_id, o.period, o.value, c.ordinal
      FROM _current_observations o JOIN series_catalog c USING (series_id)
      WHERE o.family = 'classification'
      QUALIFY o.period = max(o.period) OVER (PARTITION BY o.panel_id))
GROUP BY panel_id
