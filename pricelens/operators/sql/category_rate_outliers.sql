-- needs: category_rate_history
WITH r AS (
  SELECT panel_id, category_name, period, rate, rate_fetch_id FROM category_rate_history
  WHERE category_name IS NOT NULL AND period IS NOT NULL AND rate IS NOT NULL
), m AS (
  SELECT *, median(rate) OVER g AS median, count(*) OVER g AS n_panels FROM r WINDOW g AS (PARTITION BY category_name, period)
), s AS (SELECT *, median(abs(rate - median)) OVER (PARTITION BY category_name, period) AS spread FROM m WHERE n_panels >= 5)
SELECT panel_id, category_name, period, rate, median, spread, rate - median AS deviation, n_panels, rate_fetch_id
FROM s WHERE round(abs(rate - median), 9) > round(5 * spread, 9)
