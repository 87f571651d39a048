-- price_rows and company_rows are the results of parse_price_lines and parse_listing_lines.
SELECT p.path, p.line_no, p.ticker, p.date, p.open, p.close, p.low, p.high, p.volume, c.path AS listing_path,
       c.line_no AS listing_line_no, c.exchange, c.name, c.sector, c.industry,
       CASE WHEN c.path IS NOT NULL THEN greatest(p.received_at, c.received_at) END AS matched_at
FROM price_rows p LEFT JOIN company_rows c ON p.ticker = c.ticker
