WITH listed AS (
  SELECT ticker,
         coalesce(exchange, 'N/A') AS exchange,
         replace(coalesce(name, 'N/A'), ',', ' ') AS name,
         coalesce(sector, 'N/A') AS sector,
         coalesce(industry, 'N/A') AS industry
  FROM stock_listings
  WHERE ticker IN (SELECT ticker FROM stock_prices WHERE ticker IS NOT NULL)
)
SELECT * FROM listed
