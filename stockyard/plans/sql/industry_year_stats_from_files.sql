WITH pl AS (
  SELECT path, line_no, received_at, line,
         trim(line, ' ' || chr(9) || chr(13)) AS s
  FROM price_lines
),
pf AS (
  SELECT *, string_split(s, ',') AS f FROM pl
),
pr AS (
  SELECT path, line_no, received_at, line, s, len(f) AS n,
         CASE WHEN f[1] IN ('', 'N/A') THEN NULL ELSE f[1] END AS raw_ticker,
         CASE WHEN f[2] IN ('', 'N/A') THEN NULL ELSE f[2] END AS raw_open,
         CASE WHEN f[3] IN ('', 'N/A') THEN NULL ELSE f[3] END AS raw_close,
         CASE WHEN f[4] IN ('', 'N/A') THEN NULL ELSE f[4] END AS raw_adj_close,
         CASE WHEN f[5] IN ('', 'N/A') THEN NULL ELSE f[5] END AS raw_low,
         CASE WHEN f[6] IN ('', 'N/A') THEN NULL ELSE f[6] END AS raw_high,
         CASE WHEN f[7] IN ('', 'N/A') THEN NULL ELSE f[7] END AS raw_volume,
         CASE WHEN f[8] IN ('', 'N/A') THEN NULL ELSE f[8] END AS raw_date
  FROM pf
),
pk AS (
  SELECT *,
         ((raw_open IS NULL OR regexp_full_match(raw_open, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'))
          AND (raw_close IS NULL OR regexp_full_match(raw_close, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'))
          AND (raw_adj_close IS NULL OR regexp_full_match(raw_adj_close, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'))
          AND (raw_low IS NULL OR regexp_full_match(raw_low, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'))
          AND (raw_high IS NULL OR regexp_full_match(raw_high, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'))
          AND (raw_volume IS NULL OR regexp_full_match(raw_volume, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'))) AS numbers_ok,
         CASE WHEN regexp_full_match(raw_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN CAST(try_strptime(raw_date, '%Y-%m-%d') AS DATE) END AS parsed_date
  FROM pr
),
classified AS (
  SELECT *,
         CASE WHEN s = '' THEN 'blank'
              WHEN s = 'ticker,open,close,adj_close,low,high,volume,date' THEN 'header'
              WHEN n = 8 AND numbers_ok AND (raw_date IS NULL OR parsed_date IS NOT NULL) THEN 'accepted'
              ELSE 'rejected' END AS kind,
         CASE WHEN n <> 8 THEN 'field_count'
              WHEN NOT numbers_ok THEN 'bad_number'
              ELSE 'bad_date' END AS why
  FROM pk
),
parsed AS (
  SELECT path, line_no, received_at, raw_ticker AS ticker,
         TRY_CAST(raw_open AS DOUBLE) AS open, TRY_CAST(raw_close AS DOUBLE) AS close,
         TRY_CAST(raw_adj_close AS DOUBLE) AS adj_close, TRY_CAST(raw_low AS DOUBLE) AS low,
         TRY_CAST(raw_high AS DOUBLE) AS high, TRY_CAST(raw_volume AS DOUBLE) AS volume,
         parsed_date AS date
  FROM classified
  WHERE kind = 'accepted'
),
ll AS (
  SELECT path, line_no, received_at, line, regexp_replace(line, '\r$', '') AS t
  FROM listing_lines
),
lk AS (
  SELECT *,
         CASE WHEN t = '' THEN 'blank'
              WHEN t = 'ticker,exchange,name,sector,industry' THEN 'header'
              WHEN regexp_full_match(t, '("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?)') THEN 'accepted'
              ELSE 'rejected' END AS kind
  FROM ll
),
parsed_listings AS (
  SELECT path, line_no, received_at,
         CASE WHEN (CASE WHEN starts_with(regexp_extract(t, '^("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?)$', 1), '"') THEN replace(substr(regexp_extract(t, '^("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?)$', 1), 2, length(regexp_extract(t, '^("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?)$', 1)) - 2), '""', '"') ELSE regexp_extract(t, '^("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?)$', 1) END) IN ('', 'N/A') THEN NULL ELSE (CASE WHEN starts_with(regexp_extract(t, '^("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?)$', 1), '"') THEN replace(substr(regexp_extract(t, '^("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?)$', 1), 2, length(regexp_extract(t, '^("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?)$', 1)) - 2), '""', '"') ELSE regexp_extract(t, '^("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?)$', 1) END) END AS ticker,
         CASE WHEN (CASE WHEN starts_with(regexp_extract(t, '^("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?)$', 2), '"') THEN replace(substr(regexp_extract(t, '^("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?)$', 2), 2, length(regexp_extract(t, '^("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?)$', 2)) - 2), '""', '"') ELSE regexp_extract(t, '^("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?)$', 2) END) IN ('', 'N/A') THEN NULL ELSE (CASE WHEN starts_with(regexp_extract(t, '^("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?)$', 2), '"') THEN replace(substr(regexp_extract(t, '^("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?)$', 2), 2, length(regexp_extract(t, '^("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?)$', 2)) - 2), '""', '"') ELSE regexp_extract(t, '^("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?)$', 2) END) END AS exchange,
         CASE WHEN (CASE WHEN starts_with(regexp_extract(t, '^("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?)$', 3), '"') THEN replace(substr(regexp_extract(t, '^("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?)$', 3), 2, length(regexp_extract(t, '^("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?)$', 3)) - 2), '""', '"') ELSE regexp_extract(t, '^("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?)$', 3) END) IN ('', 'N/A') THEN NULL ELSE (CASE WHEN starts_with(regexp_extract(t, '^("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?)$', 3), '"') THEN replace(substr(regexp_extract(t, '^("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?)$', 3), 2, length(regexp_extract(t, '^("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?)$', 3)) - 2), '""', '"') ELSE regexp_extract(t, '^("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?)$', 3) END) END AS name,
         CASE WHEN (CASE WHEN starts_with(regexp_extract(t, '^("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?)$', 4), '"') THEN replace(substr(regexp_extract(t, '^("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?)$', 4), 2, length(regexp_extract(t, '^("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?)$', 4)) - 2), '""', '"') ELSE regexp_extract(t, '^("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?)$', 4) END) IN ('', 'N/A') THEN NULL ELSE (CASE WHEN starts_with(regexp_extract(t, '^("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?)$', 4), '"') THEN replace(substr(regexp_extract(t, '^("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?)$', 4), 2, length(regexp_extract(t, '^("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?)$', 4)) - 2), '""', '"') ELSE regexp_extract(t, '^("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?)$', 4) END) END AS sector,
         CASE WHEN (CASE WHEN starts_with(regexp_extract(t, '^("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?)$', 5), '"') THEN replace(substr(regexp_extract(t, '^("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?)$', 5), 2, length(regexp_extract(t, '^("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?)$', 5)) - 2), '""', '"') ELSE regexp_extract(t, '^("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?)$', 5) END) IN ('', 'N/A') THEN NULL ELSE (CASE WHEN starts_with(regexp_extract(t, '^("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?)$', 5), '"') THEN replace(substr(regexp_extract(t, '^("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?)$', 5), 2, length(regexp_extract(t, '^("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?)$', 5)) - 2), '""', '"') ELSE regexp_extract(t, '^("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?),("(?:[^"]|"")*"|(?:[^",][^,]*)?)$', 5) END) END AS industry
  FROM lk
  WHERE kind = 'accepted'
),
listed AS (
  SELECT ticker,
         coalesce(exchange, 'N/A') AS exchange,
         replace(coalesce(name, 'N/A'), ',', ' ') AS name,
         coalesce(sector, 'N/A') AS sector,
         coalesce(industry, 'N/A') AS industry
  FROM parsed_listings
  WHERE ticker IN (SELECT ticker FROM parsed WHERE ticker IS NOT NULL)
),
quotes AS (
  SELECT p.ticker, p.open, p.close, p.low, p.high, p.volume, p.date,
         l.exchange, l.name, l.sector, l.industry
  FROM parsed p JOIN listed l ON p.ticker = l.ticker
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
members AS (
  SELECT sector, industry, year, ticker,
         sum(open) AS sum_open, sum(close) AS sum_close,
         max(((close) - (open)) / NULLIF(open, 0) * 100) AS best_day,
         max(volume) AS max_day_volume, sum(volume) AS total_volume
  FROM clean
  GROUP BY sector, industry, year, ticker
),
grouped AS (
  SELECT sector, industry, year,
         sum(sum_open) AS sum_open, sum(sum_close) AS sum_close,
         first(ticker ORDER BY best_day DESC, ticker) FILTER (WHERE best_day IS NOT NULL) AS gain_ticker,
         max(best_day) AS gain_value,
         first(ticker ORDER BY total_volume DESC, ticker) FILTER (WHERE total_volume IS NOT NULL) AS volume_ticker,
         max(total_volume) AS volume_value
  FROM members
  GROUP BY sector, industry, year
)
SELECT sector, industry, year,
       CAST(round(CAST(CAST(((sum_close) - (sum_open)) / NULLIF(sum_open, 0) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS industry_percent_change,
       gain_ticker AS ticker_max_change,
       CAST(round(CAST(CAST(gain_value AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS max_percent_change,
       volume_ticker AS ticker_max_volume,
       volume_value AS max_volume
FROM grouped
ORDER BY sector, industry_percent_change DESC NULLS LAST, industry, year
