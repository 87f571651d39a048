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
stats AS (
  SELECT ticker, name, year,
         first(close ORDER BY date, close) FILTER (WHERE close IS NOT NULL) AS first_close,
         last(close ORDER BY date, close) FILTER (WHERE close IS NOT NULL) AS last_close,
         min(low) AS min_price, max(high) AS max_price, avg(volume) AS avg_volume
  FROM clean
  GROUP BY ticker, name, year
),
report AS (
  SELECT ticker, name, year,
         CAST(round(CAST(CAST(((last_close) - (first_close)) / NULLIF(first_close, 0) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS percent_change,
         min_price, max_price,
         CAST(round(CAST(CAST(avg_volume AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS avg_volume
  FROM stats
),
banded AS (
  SELECT ticker, year, CAST(floor(percent_change / 10) * 10 AS BIGINT) AS band FROM report WHERE percent_change IS NOT NULL
)
SELECT a.year AS first_year, a.band AS band_1, b.band AS band_2, c.band AS band_3,
       count(*) AS members, list(a.ticker ORDER BY a.ticker) AS tickers
FROM banded a
JOIN banded b ON b.ticker = a.ticker AND b.year = a.year + 1
JOIN banded c ON c.ticker = a.ticker AND c.year = a.year + 2
GROUP BY ALL HAVING count(*) > 1
