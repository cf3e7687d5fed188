-- The entities that occur in the pages. SQL has no table of entity names, so only common ones are spelled out.
WITH found AS (
    SELECT DISTINCT unnest(regexp_extract_all(html, '&#?\w+;')) AS entity
    FROM (SELECT html FROM calendar_pages UNION ALL SELECT html FROM filing_documents)
)
SELECT map(list(entity), list(chr(CASE
           WHEN entity ILIKE '&#x%' THEN try_cast('0x' || entity[4:-2] AS INT)
           WHEN entity LIKE '&#%' THEN try_cast(entity[3:-2] AS INT)
           ELSE MAP {'quot': 34, 'amp': 38, 'apos': 39, 'lt': 60, 'gt': 62, 'nbsp': 160, 'eacute': 233,
                     'mdash': 8212, 'rsquo': 8217}[entity[2:-2]] END))) AS characters
FROM found
