WITH cleaned AS (
  SELECT *, CASE WHEN NOT isnan(open) THEN open END AS o, CASE WHEN NOT isnan(close) THEN close END AS c,
         CASE WHEN NOT isnan(low) THEN low END AS l, CASE WHEN NOT isnan(high) THEN high END AS h,
         CASE WHEN NOT isnan(volume) THEN volume END AS v
  FROM stock_prices
),
judged AS (
  SELECT *, list_filter([
    CASE WHEN ticker IS NULL OR date IS NULL OR o IS NULL OR c IS NULL OR l IS NULL OR h IS NULL OR v IS NULL THEN 'missing' END,
    CASE WHEN least(o, c, l, h) <= 0 THEN 'not_positive' END,
    CASE WHEN v < 0 THEN 'negative_volume' END,
    CASE WHEN o < l OR c < l OR o > h OR c > h OR l > h THEN 'outside_range' END], lambda x: x IS NOT NULL) AS reasons
  FROM cleaned
)
SELECT ticker, open, close, adj_close, low, high, volume, date, reasons FROM judged WHERE len(reasons) > 0
