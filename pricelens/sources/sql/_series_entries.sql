-- block: entries of array bodies, each parsed (needs: _series_fetch_once)
SELECT fetch_id, elem,
       json_type(elem) = 'OBJECT' AS is_object,
       data_text, valor_text,
       CASE WHEN regexp_full_match(data_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN try_cast(printf('%04d-%02d-01', split_part(data_text, '/', 3)::INT,
                                 split_part(data_text, '/', 2)::INT) AS DATE) END AS month_start,
       CASE WHEN regexp_full_match(data_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN try_cast(printf('%04d-%02d-%02d', split_part(data_text, '/', 3)::INT,
                                 split_part(data_text, '/', 2)::INT,
                                 split_part(data_text, '/', 1)::INT) AS DATE) END AS day,
       CASE WHEN regexp_full_match(replace(valor_text, ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
            THEN try_cast(replace(valor_text, ',', '.') AS DOUBLE) END AS value
FROM (
  SELECT fetch_id, elem,
         CASE WHEN json_type(elem) = 'OBJECT' THEN json_extract_string(elem, '$.data') END AS data_text,
         CASE WHEN json_type(elem) = 'OBJECT' THEN json_extract_string(elem, '$.valor') END AS valor_text
  FROM (
    SELECT fetch_id,
           unnest(CASE WHEN json_valid(body) THEN
                    CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END END) AS elem
    FROM _series_fetch_once
  )
)
