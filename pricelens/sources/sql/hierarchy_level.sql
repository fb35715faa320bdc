-- needs: _cube_fetch_once, _cube_cells
WITH names AS (
  SELECT DISTINCT category_name,
         regexp_replace(category_name, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS stripped
  FROM _cube_cells
), coded AS (SELECT *, regexp_extract(stripped, '^([0-9]+)\.', 1) AS code FROM names)
SELECT category_name,
       CASE WHEN stripped = 'Índice geral' THEN 'total'
            WHEN length(code) = 1 THEN 'group' WHEN length(code) = 2 THEN 'subgroup'
            WHEN length(code) = 4 THEN 'item' WHEN length(code) = 7 THEN 'subitem'
            ELSE 'other' END AS level,
       CASE WHEN stripped <> 'Índice geral' AND length(code) IN (1, 2, 4, 7) THEN code END AS prefix
FROM coded
