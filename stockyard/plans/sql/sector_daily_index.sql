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
),
daily AS (
  SELECT sector, date, count(*) AS tickers, avg(percent_change) AS mean_return
  FROM returns JOIN listed USING (ticker) WHERE percent_change IS NOT NULL GROUP BY sector, date
)
SELECT sector, date, tickers, mean_return,
       100 * product(1 + mean_return / 100) OVER (PARTITION BY sector ORDER BY date) AS index_level
FROM daily
