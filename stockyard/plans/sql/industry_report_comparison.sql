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
returns AS (
  SELECT sector, industry, year, ticker,
         first(open ORDER BY date, open) FILTER (WHERE open IS NOT NULL) AS first_open,
         last(close ORDER BY date, close) FILTER (WHERE close IS NOT NULL) AS last_close,
         sum(volume) AS total_volume
  FROM clean
  GROUP BY sector, industry, year, ticker
),
members AS (
  SELECT *, ((last_close) - (first_open)) / NULLIF(first_open, 0) * 100 AS percent_change FROM returns
),
period AS (
  SELECT sector, industry, year,
         sum(first_open) AS sum_open, sum(last_close) AS sum_close,
         first(ticker ORDER BY percent_change DESC, ticker) FILTER (WHERE percent_change IS NOT NULL) AS gain_ticker,
         max(percent_change) AS gain_value,
         first(ticker ORDER BY total_volume DESC, ticker) FILTER (WHERE total_volume IS NOT NULL) AS volume_ticker,
         max(total_volume) AS volume_value
  FROM members
  GROUP BY sector, industry, year
),
all_days AS (
  SELECT sector, industry, year, ((sum(close)) - (sum(open))) / NULLIF(sum(open), 0) * 100 AS all_days_change
  FROM clean
  GROUP BY sector, industry, year
)
SELECT a.sector, a.industry, a.year, a.all_days_change,
       ((p.sum_close) - (p.sum_open)) / NULLIF(p.sum_open, 0) * 100 AS period_change,
       (((p.sum_close) - (p.sum_open)) / NULLIF(p.sum_open, 0) * 100) - a.all_days_change AS difference
FROM all_days a JOIN period p USING (sector, industry, year)
