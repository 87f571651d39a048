WITH listed AS (
  SELECT DISTINCT ticker, coalesce(sector, 'N/A') AS sector, coalesce(industry, 'N/A') AS industry FROM stock_listings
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
falls AS (
  SELECT a.ticker, a.date, a.close, max(b.close) AS high, (a.close - max(b.close)) / max(b.close) * 100 AS fall
  FROM closes a JOIN closes b ON a.ticker = b.ticker AND b.date <= a.date
  GROUP BY a.ticker, a.date, a.close
),
deepest AS (
  SELECT * FROM falls QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fall, date) = 1
),
spans AS (
  SELECT d.ticker, sector, industry, date AS trough_date,
         (SELECT min(c.date) FROM closes c WHERE c.ticker = d.ticker AND c.close = d.high) AS peak_date
  FROM deepest d JOIN listed l ON d.ticker = l.ticker
  WHERE fall < 0
)
SELECT a.sector, a.industry, a.ticker AS ticker_a, b.ticker AS ticker_b, greatest(a.peak_date, b.peak_date) AS overlap_start,
       least(a.trough_date, b.trough_date) AS overlap_end,
       date_diff('day', greatest(a.peak_date, b.peak_date), least(a.trough_date, b.trough_date)) + 1 AS overlap_days
FROM spans a JOIN spans b ON a.sector = b.sector AND a.industry = b.industry AND a.ticker < b.ticker
  AND a.peak_date <= b.trough_date AND b.peak_date <= a.trough_date
