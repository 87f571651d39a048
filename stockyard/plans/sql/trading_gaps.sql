WITH present AS (SELECT DISTINCT ticker, date FROM stock_prices WHERE ticker IS NOT NULL AND date IS NOT NULL),
steps AS (SELECT ticker, date, lead(date) OVER (PARTITION BY ticker ORDER BY date) AS next_date FROM present)
SELECT ticker, s.date AS last_before, next_date AS first_after, count(*) AS missing_days
FROM steps s JOIN (SELECT DISTINCT date FROM present) d ON d.date > s.date AND d.date < next_date
GROUP BY ALL
