-- block: typed long cube rows (needs: _cube_fetch_once, _cube_cells)
SELECT fetch_id, panel_id, fetched_at, variable_id, category_id, category_name,
       CASE WHEN regexp_full_match(period_key, '[0-9]{6}')
            THEN try_cast(left(period_key, 4) || '-' || right(period_key, 2) || '-01' AS DATE) END AS period,
       value_text,
       CASE WHEN regexp_full_match(value_text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
            THEN try_cast(value_text AS DOUBLE) END AS value,
       source_pos
FROM _cube_cells
