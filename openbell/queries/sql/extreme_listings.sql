-- uses: clean_listings
SELECT side,
       (row_number() OVER (PARTITION BY side ORDER BY if(side = 'top', -underpricing, underpricing), listing_id))::INT
           AS place,
       listing_id, ticker, company_name, sector, underpricing
FROM (SELECT *, unnest(['top', 'bottom']) AS side FROM clean_listings)
QUALIFY place <= 15
