-- needs: OBS, _headline_c12
SELECT period, count(*) AS n_panels, min(c12) AS min_c12, median(c12) AS median_c12, max(c12) AS max_c12
FROM _headline_c12 WHERE c12 IS NOT NULL GROUP BY period
