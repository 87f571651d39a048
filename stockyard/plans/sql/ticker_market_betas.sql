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
moved AS (
  SELECT ticker, percent_change AS own, avg(percent_change) OVER (PARTITION BY date) AS market
  FROM returns WHERE percent_change IS NOT NULL
)
SELECT ticker, count(*) AS days,
       CASE WHEN min(market) < max(market) THEN covar_pop(own, market) / var_pop(market) END AS beta,
       CASE WHEN min(market) < max(market) AND min(own) < max(own) THEN corr(own, market) END AS correlation
FROM moved GROUP BY ticker
