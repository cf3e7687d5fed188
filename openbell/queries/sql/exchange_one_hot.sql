-- uses: clean_listings
WITH levels AS (SELECT list_sort(list_distinct(list(exchange_name))) AS names FROM clean_listings)
SELECT listing_id, 'exchange_' || level AS indicator, (exchange_name IS NOT DISTINCT FROM level)::INT AS flag
FROM (SELECT *, unnest((SELECT names[2:] FROM levels WHERE len(names) <= 20)) AS level FROM clean_listings)
