-- uses: calendar_typed_rows
SELECT * EXCLUDE (page_id, row_no, status), page_id, row_no
FROM calendar_typed_rows
WHERE status = 'ok'
QUALIFY row_number() OVER (PARTITION BY ticker, ipo_date ORDER BY scrape_year, page_id, row_no) = 1
