-- needs: category_rate_history
WITH r AS (
  SELECT * FROM category_rate_history
  WHERE period IS NOT NULL AND rate IS NOT NULL AND weight IS NOT NULL
    AND regexp_matches(category_name, '^[\t-\r\x{85}\pZ]*[0-9]{7}\.')
), months AS (
  SELECT DISTINCT p.panel_id, p.period FROM r p JOIN r n ON n.period = p.period
  WHERE n.panel_id = 'N0000001' AND p.panel_id <> 'N0000001'
), names AS (
  SELECT DISTINCT m.panel_id, m.period, r.category_name
  FROM months m JOIN r ON r.period = m.period AND r.panel_id IN (m.panel_id, 'N0000001')
), b AS (
  SELECT x.panel_id, x.period, x.category_name, coalesce(p.rate, n.rate) AS rate, coalesce(p.weight, 0) AS weight,
         coalesce(n.rate, p.rate) AS national_rate, coalesce(n.weight, 0) AS national_weight
  FROM names x
  LEFT JOIN r p ON p.panel_id = x.panel_id AND p.period = x.period AND p.category_name = x.category_name
  LEFT JOIN r n ON n.panel_id = 'N0000001' AND n.period = x.period AND n.category_name = x.category_name
)
SELECT *, (weight + national_weight) / 2 * (rate - national_rate) / 100 AS rate_effect,
       (weight - national_weight) * (rate + national_rate) / 2 / 100 AS weight_effect,
       sum(weight * rate / 100 - national_weight * national_rate / 100) OVER (PARTITION BY panel_id, period) AS total_gap
FROM b
