SELECT ticker, count(*) AS listings,
       count(DISTINCT (exchange, name, sector, industry)) AS distinct_rows,
       ticker IN (SELECT ticker FROM stock_prices WHERE ticker IS NOT NULL) AS has_prices
FROM stock_listings
GROUP BY ticker
HAVING count(*) >= 2
