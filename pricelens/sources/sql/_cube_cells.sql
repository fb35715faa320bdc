-- block: long cube rows of bodies that are arrays of objects (needs: _cube_fetch_once)
WITH bodies AS (
  SELECT fetch_id, panel_id, fetched_at,
         CASE WHEN json_valid(body) THEN
           CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END END AS vars
  FROM _cube_fetch_once
), variables AS (
  SELECT fetch_id, panel_id, fetched_at, vi, vars[vi] AS v
  FROM (SELECT *, unnest(range(1, len(vars)::BIGINT + 1)) AS vi FROM bodies
        WHERE vars IS NOT NULL AND list_bool_and(list_transform(vars, lambda x: json_type(x) = 'OBJECT')))
), results AS (
  SELECT fetch_id, panel_id, fetched_at, vi, json_extract_string(v, '$.id') AS variable_id,
         ri, json_extract(v, '$.resultados')->>(ri - 1) AS r_text
  FROM (SELECT *, unnest(range(1, coalesce(json_array_length(json_extract(v, '$.resultados')), 0)::BIGINT + 1)) AS ri
        FROM variables)
), categories AS (
  SELECT fetch_id, panel_id, fetched_at, vi, variable_id, ri, r_text, ci,
         cat_keys[ci] AS category_id,
         json_extract_string(cat, '$."' || cat_keys[ci] || '"') AS category_name
  FROM (SELECT *, unnest(range(1, len(cat_keys)::BIGINT + 1)) AS ci
        FROM (SELECT *, json_extract(r_text, '$.classificacoes[0].categoria') AS cat,
                     json_keys(json_extract(r_text, '$.classificacoes[0].categoria')) AS cat_keys
              FROM results))
), positioned AS (
  SELECT *, row_number() OVER (PARTITION BY fetch_id, vi ORDER BY ri, ci) AS source_pos
  FROM categories
), series AS (
  SELECT fetch_id, panel_id, fetched_at, variable_id, category_id, category_name, source_pos,
         json_extract(s, '$.serie') AS serie
  FROM (SELECT *, unnest(json_extract(r_text, '$.series[*]')) AS s FROM positioned)
)
SELECT fetch_id, panel_id, fetched_at, variable_id, category_id, category_name, source_pos,
       k AS period_key, json_extract_string(serie, '$."' || k || '"') AS value_text
FROM (SELECT *, unnest(json_keys(serie)) AS k FROM series)
