-- needs: _series_fetch_once
SELECT * FROM (
  SELECT f.fetch_id, f.panel_id, f.code, f.fetched_at, f.landed_at,
         (SELECT g.fetch_id FROM _series_fetch_once g
          WHERE g.panel_id = f.panel_id AND g.code = f.code AND g.landed_at < f.landed_at
            AND (g.fetched_at > f.fetched_at OR (g.fetched_at = f.fetched_at AND g.fetch_id > f.fetch_id))
          ORDER BY g.fetched_at DESC, g.fetch_id DESC LIMIT 1) AS newer_fetch_id,
         (epoch_us(f.landed_at) - epoch_us(f.fetched_at)) / 1e6 AS lateness_seconds
  FROM _series_fetch_once f
) WHERE newer_fetch_id IS NOT NULL
