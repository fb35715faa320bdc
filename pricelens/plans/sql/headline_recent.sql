-- needs: OBS
SELECT * FROM (
  SELECT panel_id, row_number() OVER (PARTITION BY panel_id ORDER BY period DESC)::INT AS recency,
         period, value AS rate,
         CASE WHEN round(value, 9) > 0.5 THEN 'high' WHEN round(value, 9) > 0.3 THEN 'medium' ELSE 'low' END AS band
  FROM _current_observations WHERE family = 'headline') WHERE recency <= 14
