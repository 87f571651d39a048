WITH p AS (
  SELECT ticker, date, CASE WHEN isnan(close) THEN NULL ELSE close END AS close
  FROM stock_prices
  WHERE ticker IS NOT NULL AND date IS NOT NULL
)
SELECT ticker, date, count(*) AS rows, count(DISTINCT close) AS distinct_closes,
       min(close) AS min_close, max(close) AS max_close
FROM p
GROUP BY ticker, date
HAVING count(*) >= 2
