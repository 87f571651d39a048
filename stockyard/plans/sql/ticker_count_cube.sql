WITH listed AS (
  SELECT DISTINCT ticker, coalesce(exchange, 'N/A') AS exchange, coalesce(sector, 'N/A') AS sector, coalesce(industry, 'N/A') AS industry
  FROM stock_listings
)
SELECT exchange, sector, industry, year, count(DISTINCT ticker) AS tickers
FROM (SELECT p.ticker, exchange, sector, industry, CAST(year(date) AS INTEGER) AS year
      FROM stock_prices p JOIN listed l ON p.ticker = l.ticker WHERE date IS NOT NULL)
GROUP BY CUBE (exchange, sector, industry, year)
HAVING count(*) > 0
