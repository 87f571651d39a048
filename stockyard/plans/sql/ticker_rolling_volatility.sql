WITH listed AS (
  SELECT DISTINCT ticker, coalesce(sector, 'N/A') AS sector, coalesce(exchange, 'N/A') AS exchange FROM stock_listings
),
closes AS (
  SELECT p.ticker, date, max(close) AS close
  FROM stock_prices p JOIN listed l ON p.ticker = l.ticker
  WHERE date IS NOT NULL AND close > 0 AND isfinite(close)
  GROUP BY p.ticker, date
),
returns AS (
  SELECT *, (close - previous_close) / previous_close * 100 AS percent_change
  FROM (SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS previous_close FROM closes)
)
SELECT ticker, date, count(percent_change) OVER recent AS returns, stddev_samp(percent_change) OVER recent AS volatility
FROM returns
WINDOW recent AS (PARTITION BY ticker ORDER BY date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
