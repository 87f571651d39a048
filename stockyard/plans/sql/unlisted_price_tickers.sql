SELECT ticker, count(*) AS price_rows, min(date) AS first_date, max(date) AS last_date
FROM stock_prices
WHERE ticker IS NOT NULL
  AND ticker NOT IN (SELECT ticker FROM stock_listings WHERE ticker IS NOT NULL)
GROUP BY ticker
