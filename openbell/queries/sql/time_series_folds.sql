-- uses: clean_listings
WITH numbered AS (
    SELECT listing_id, ipo_date, row_number() OVER (ORDER BY ipo_date, listing_id) AS seq_no, count(*) OVER () AS n
    FROM clean_listings
    WHERE ipo_date < DATE '2024-01-01'
)
SELECT listing_id, ipo_date, seq_no,
       len([k FOR k IN range(1, 6) IF seq_no > n - (6 - k) * (n // 6)])::INT AS validation_fold
FROM numbered
