-- needs: OBS, _headline_c12
SELECT period, row_number() OVER (PARTITION BY period ORDER BY round(c12, 9) DESC, panel_id)::INT AS rank,
       panel_id, c12, count(*) OVER (PARTITION BY period) AS n_panels
FROM _headline_c12 WHERE c12 IS NOT NULL
