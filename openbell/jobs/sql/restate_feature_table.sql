-- uses: build_feature_table, merge_calendar_refresh
WITH rebuilt AS (
    WITH listings AS (
        SELECT * EXCLUDE (change) REPLACE (
            coalesce(listing_id, coalesce(max(listing_id) OVER (), 0) + row_number() OVER (ORDER BY ticker, ipo_date))
            AS listing_id
        )
        FROM merge_calendar_refresh
    )
    SELECT * FROM (<<build_feature_table>>)
),
compared AS (
    SELECT version, ticker, ipo_date, COLUMNS(
        lambda name: name NOT IN (
            'version', 'listing_id', 'ticker', 'company_name', 'ipo_date', 'filing_date', 'offer_price', 'underpricing',
            'exchange_name', 'lead_underwriter', 'sector', 'industry', 'scrape_year'
        ) AND name NOT LIKE 'first_day_%' AND name NOT LIKE '%_path'
    )::DOUBLE
    FROM (SELECT 'old' AS version, * FROM build_feature_table UNION ALL SELECT 'new', * FROM rebuilt)
),
paired AS (
    SELECT
        year(ipo_date)::INT AS ipo_year,
        column_name,
        bool_or(version = 'old') AS in_old,
        bool_or(version = 'new') AS in_new,
        max(amount) FILTER (version = 'old') AS was,
        max(amount) FILTER (version = 'new') AS became
    FROM compared UNPIVOT INCLUDE NULLS (amount FOR column_name IN (COLUMNS(* EXCLUDE (version, ticker, ipo_date))))
    GROUP BY ticker, ipo_date, column_name
)
SELECT
    ipo_year,
    column_name,
    count(*) FILTER (in_old) AS n_old,
    count(*) FILTER (in_new) AS n_new,
    count(*) FILTER (in_old AND in_new) AS n_matched,
    count(*) FILTER (in_old AND was IS NULL AND became IS NOT NULL) AS n_filled,
    count(*) FILTER (in_new AND was IS NOT NULL AND became IS NULL) AS n_emptied,
    count(*) FILTER (abs(became - was) > 1e-9) AS n_changed,
    coalesce(max(abs(became - was)) FILTER (abs(became - was) > 1e-9), 0) AS max_change
FROM paired
GROUP BY ipo_year, column_name
