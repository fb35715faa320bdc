-- block: each panel's latest-period basket (needs: CUBE)
WITH latest AS (
  SELECT * FROM _current_cube QUALIFY period IS NOT DISTINCT FROM max(period) OVER (PARTITION BY panel_id)
), named AS (
  SELECT r.panel_id, r.period, r.category_name, r.value AS rate, w.value AS weight,
         r.source_pos, w.source_pos AS weight_pos,
         regexp_replace(r.category_name, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS stripped
  FROM latest r JOIN latest w
    ON r.panel_id = w.panel_id AND r.period = w.period AND r.category_name = w.category_name
  WHERE r.variable_id = '63' AND w.variable_id = '66' AND r.value IS NOT NULL AND w.value IS NOT NULL
)
SELECT panel_id, period, category_name,
       CASE WHEN stripped = 'Índice geral' THEN 'total'
            WHEN length(regexp_extract(stripped, '^([0-9]+)\.', 1)) = 1 THEN 'group'
            WHEN length(regexp_extract(stripped, '^([0-9]+)\.', 1)) = 2 THEN 'subgroup'
            WHEN length(regexp_extract(stripped, '^([0-9]+)\.', 1)) = 4 THEN 'item'
            WHEN length(regexp_extract(stripped, '^([0-9]+)\.', 1)) = 7 THEN 'subitem'
            ELSE 'other' END AS level,
       rate, weight, weight / 100 * rate AS contribution, source_pos, weight_pos
FROM named
