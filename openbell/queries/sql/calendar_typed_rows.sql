-- uses: calendar_table_cells
WITH texts AS (
    SELECT page_id, row_no, bool_or(ragged) AS ragged,
           arg_min(cell_text, col_no) FILTER (column_name IN ('Symbol', 'Ticker')) AS ticker,
           arg_min(cell_text, col_no) FILTER (column_name IN ('Company', 'Company Name')) AS company_name,
           arg_min(cell_text, col_no) FILTER (column_name IN ('IPO Date', 'Date')) AS date_text,
           arg_min(cell_text, col_no) FILTER (column_name IN ('Price', 'IPO Price', 'Offer Price')) AS offer_price,
           arg_min(cell_text, col_no) FILTER (column_name IN ('Shares', 'Shares Offered')) AS shares_offered,
           arg_min(cell_text, col_no) FILTER (column_name IN ('$ Raised', 'Amount Raised ($M)')) AS offer_size_m,
           arg_min(cell_text, col_no) FILTER (column_name IN ('Return', '1st Day Return')) AS first_day_return_pct,
           arg_min(cell_text, col_no) FILTER (column_name = 'Exchange') AS exchange_name,
           arg_min(cell_text, col_no) FILTER (column_name IN ('Underwriter', 'Lead Underwriter')) AS lead_underwriter,
           arg_min(cell_text, col_no) FILTER (column_name = 'Sector') AS sector,
           arg_min(cell_text, col_no) FILTER (column_name = 'Industry') AS industry
    FROM calendar_table_cells
    GROUP BY page_id, row_no
),
typed AS (
    SELECT page_id, row_no, ragged, offer_size_m IS NOT NULL AS has_size,
           nullif(COLUMNS('ticker|_name|underwriter|sector|industry'), ''),
           try_cast(regexp_extract(regexp_replace(COLUMNS('offer|_pct'), '[$,%\s\p{Z}]', '', 'g'),
                                   '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE),
           try_strptime(date_text, ['%b %-d, %Y', '%Y-%m-%d', '%m/%d/%Y'])::DATE AS ipo_date
    FROM texts
)
SELECT page_id, row_no,
       CASE WHEN ragged THEN 'ragged' WHEN ticker IS NULL THEN 'no_ticker' ELSE 'ok' END AS status,
       ticker, company_name, ipo_date, offer_price, shares_offered,
       if(has_size, offer_size_m, offer_price * shares_offered / 1e6) AS offer_size_m,
       first_day_return_pct, exchange_name, lead_underwriter, sector, industry, scrape_year
FROM typed
JOIN calendar_pages USING (page_id)
