WITH described AS (
    SELECT column_name, row_number() OVER () AS place,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END
               AS data_type
    FROM (DESCRIBE listings)
),
counted AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (offer_price, shares_offered, offer_size_m,
                                                        first_day_return_pct))),
                    count(*) - count(nullif(COLUMNS('offer|_pct')::VARCHAR, 'nan'))
             FROM listings)
    ON COLUMNS(*) INTO NAME column_name VALUE n_missing
)
SELECT column_name, data_type, n_missing, pct_missing,
       (row_number() OVER (ORDER BY pct_missing DESC, place))::INT AS report_rank
FROM described
JOIN (SELECT *, floor(10000 * n_missing / (SELECT nullif(count(*), 0) FROM listings) + 0.5) / 100 AS pct_missing
      FROM counted) USING (column_name)
