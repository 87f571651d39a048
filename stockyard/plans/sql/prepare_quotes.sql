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
)
SELECT * FROM quotes
