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
spaced AS (
  SELECT *, received_at > lag(received_at) OVER (ORDER BY received_at) + INTERVAL 7 DAYS AS starts FROM classified
),
numbered AS (
  SELECT *, count(*) FILTER (starts) OVER (ORDER BY received_at) AS burst FROM spaced
)
SELECT min(received_at) AS started_at, max(received_at) AS ended_at, count(DISTINCT path) AS files, count(*) AS lines,
       count(*) FILTER (kind = 'accepted') AS accepted, count(*) FILTER (kind = 'rejected') AS rejected
FROM numbered GROUP BY burst
