-- needs: CUBE, _current_basket
WITH heads AS (
  SELECT panel_id, fetch_id, fetched_at FROM _cube_fetch_once
  QUALIFY row_number() OVER (PARTITION BY panel_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
), c AS (SELECT panel_id, count(*) AS n_rows, max(period) AS latest_period FROM _current_cube GROUP BY 1),
b AS (SELECT panel_id, count(*) AS n_pairs, count(*) FILTER (WHERE level = 'total') AS n_total
      FROM _current_basket GROUP BY 1)
SELECT h.panel_id, h.fetch_id, h.fetched_at,
       CASE WHEN c.n_rows IS NULL THEN 'failed' WHEN coalesce(b.n_pairs, 0) = 0 THEN 'empty_basket'
            WHEN b.n_total = 0 THEN 'no_total' ELSE 'ok' END AS status,
       c.latest_period, coalesce(b.n_pairs, 0) AS n_pairs
FROM heads h LEFT JOIN c USING (panel_id) LEFT JOIN b USING (panel_id)
