-- needs: _cube_fetch_once, _cube_cells, _cube_rows
WITH pub AS (
  SELECT * FROM _cube_rows WHERE variable_id IN ('63', '66') AND value IS NOT NULL
), best AS (
  SELECT * FROM pub QUALIFY row_number() OVER (
    PARTITION BY panel_id, category_name, period, variable_id
    ORDER BY fetched_at DESC, fetch_id DESC, source_pos) = 1
)
SELECT panel_id, category_name, period,
       max(value) FILTER (WHERE variable_id = '63') AS rate,
       max(value) FILTER (WHERE variable_id = '66') AS weight,
       max(fetch_id) FILTER (WHERE variable_id = '63') AS rate_fetch_id,
       max(fetch_id) FILTER (WHERE variable_id = '66') AS weight_fetch_id
FROM best GROUP BY 1, 2, 3
