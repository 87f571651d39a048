WITH ll AS (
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
)
SELECT * FROM parsed_listings
