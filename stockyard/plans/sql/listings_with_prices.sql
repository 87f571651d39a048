SELECT * FROM stock_listings
WHERE ticker IN (SELECT ticker FROM stock_prices WHERE ticker IS NOT NULL)
