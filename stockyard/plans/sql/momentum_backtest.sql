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
months AS (
  SELECT ticker, CAST(date_trunc('month', date) AS DATE) AS month, arg_max(close, date) AS close FROM returns GROUP BY ALL
),
rated AS (
  SELECT a.month, a.ticker, (b.close - c.close) / c.close * 100 AS score, coalesce((m.close - b.close) / b.close * 100, 0) AS change
  FROM (SELECT CAST(month + INTERVAL 1 MONTH AS DATE) AS month, ticker FROM months) a
  JOIN months b ON b.ticker = a.ticker AND b.month = a.month - INTERVAL 1 MONTH
  JOIN months c ON c.ticker = a.ticker AND c.month = a.month - INTERVAL 13 MONTH
  LEFT JOIN months m ON m.ticker = a.ticker AND m.month = a.month
  WHERE a.month <= (SELECT max(month) FROM months)
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY score DESC, ticker) <= ceil(count(*) OVER (PARTITION BY month) / 10) AS kept
  FROM rated
),
monthly AS (
  SELECT month, count(*) AS eligible, count(*) FILTER (kept) AS held, avg(change) FILTER (kept) AS portfolio_return,
         avg(change) AS market_return
  FROM placed GROUP BY month
)
SELECT *, 100 * product(1 + portfolio_return / 100) OVER (ORDER BY month) AS portfolio_value FROM monthly
