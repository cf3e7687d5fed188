-- uses: tidy_deals
WITH dated AS (SELECT *, lower(lead_underwriter) AS name FROM tidy_deals WHERE ipo_date IS NOT NULL),
names AS (SELECT DISTINCT name FROM dated),
full_names AS (FROM names a WHERE NOT EXISTS (FROM names b WHERE starts_with(b.name, a.name || ' '))),
merged AS (
    SELECT a.name, max(b.name) AS full_name
    FROM names a JOIN full_names b ON starts_with(b.name, a.name || ' ')
    GROUP BY a.name HAVING count(*) = 1),
entries AS (
    SELECT coalesce(full_name, name, 'unknown') AS underwriter, year(ipo_date)::INT AS ipo_year, count(*) AS n_deals,
           coalesce(sum(offer_size_m) FILTER (offer_size_m > 0), 0) AS proceeds_m,
           median(underpricing) AS median_return,
           sum(underpricing * offer_price * shares_offered / 1e6)
               FILTER (offer_price > 0 AND shares_offered > 0) AS money_left_m
    FROM dated LEFT JOIN merged USING (name)
    GROUP BY ALL)
SELECT * REPLACE (if(abs(money_left_m) >= 1e-9, money_left_m, 0) AS money_left_m),
       if(underwriter = 'unknown', NULL, row_number() OVER (
           PARTITION BY ipo_year
           ORDER BY underwriter = 'unknown', round(proceeds_m, 4) DESC, underwriter))::INT AS league_rank
FROM entries
