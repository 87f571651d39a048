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
daily AS (
  SELECT sector, industry, year, ticker, date, ((close) - (open)) / NULLIF(open, 0) * 100 AS percent_change
  FROM clean
)
SELECT sector, industry, year,
       CAST(row_number() OVER (PARTITION BY sector, industry, year
                               ORDER BY percent_change DESC NULLS LAST, ticker, date) AS INTEGER) AS gain_rank,
       ticker, date, percent_change
FROM daily
