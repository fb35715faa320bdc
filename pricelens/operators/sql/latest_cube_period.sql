-- needs: CUBE
SELECT panel_id, period, count(*) AS n_rows, count(value) AS n_values, count(value) = 0 AS placeholders_only
FROM (SELECT * FROM _current_cube QUALIFY period IS NOT DISTINCT FROM max(period) OVER (PARTITION BY panel_id))
GROUP BY 1, 2
