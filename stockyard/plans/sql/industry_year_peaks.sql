WITH listed AS (
  SELECT ticker,
         coalesce(exchange, 'N/A') AS exchange,
         replace(coalesce(name, 'N/A'), ',', ' ') AS name,
         coalesce(sector, 'N/A') AS sector,
         coalesce(industry, 'N/A') AS industry
  FROM stock_listings
  WHERE ticker IN (SELECT ticker FROM stock_prices WHERE ticker IS NOT NULL)
),
quotes AS (
  SELECT p.ticker, p.open, p.close, p.low, p.high, p.volume, p.date,
         l.exchange, l.name, l.sector, l.industry
  FROM stock_prices p JOIN listed l ON p.ticker = l.ticker
),
clean AS (
  SELECT ticker, name, sector, industry, date, CAST(year(date) AS INTEGER) AS year,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
  FROM quotes
  WHERE date IS NOT NULL
),
members AS (
  SELECT sector, industry, year, ticker,
         sum(open) AS sum_open, sum(close) AS sum_close,
         max(((close) - (open)) / NULLIF(open, 0) * 100) AS best_day,
         max(volume) AS max_day_volume, sum(volume) AS total_volume
  FROM clean
  GROUP BY sector, industry, year, ticker
),
grouped AS (
  SELECT sector, industry, year,
         sum(sum_open) AS sum_open, sum(sum_close) AS sum_close,
         first(ticker ORDER BY best_day DESC, ticker) FILTER (WHERE best_day IS NOT NULL) AS gain_ticker,
         max(best_day) AS gain_value,
         first(ticker ORDER BY max_day_volume DESC, ticker) FILTER (WHERE max_day_volume IS NOT NULL) AS volume_ticker,
         max(max_day_volume) AS volume_value
  FROM members
  GROUP BY sector, industry, year
)
SELECT sector, industry, year,
       ((sum_close) - (sum_open)) / NULLIF(sum_open, 0) * 100 AS industry_percent_change,
       gain_ticker AS ticker_max_change,
       CAST(round(CAST(CAST(gain_value AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS max_percent_change,
       volume_ticker AS ticker_max_volume,
       volume_value AS max_volume
FROM grouped
ORDER BY sector, industry_percent_change DESC NULLS LAST, industry, year
