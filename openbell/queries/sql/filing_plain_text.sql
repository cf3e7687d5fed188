-- uses: html_entities
WITH untagged AS (
    SELECT url, (SELECT characters FROM html_entities) AS characters,
           regexp_replace(arg_max(html, fetched_at),
                          '(?is)<!--.*?-->|<script\b.*?</script>|<style\b.*?</style>|<[a-z/!][^>]*>', ' ', 'g') AS body
    FROM filing_documents
    WHERE http_status = 200 AND html IS NOT NULL
    GROUP BY url
),
decoded AS (
    SELECT url,
           array_to_string([coalesce(characters[x], x) FOR x IN regexp_extract_all(body, '&#?\w+;|[^&]+|&')], '')
               AS body
    FROM untagged
)
SELECT url,
       coalesce(body, '').regexp_replace('[ \t]+', ' ', 'g')
                         .regexp_replace('\n{3,}', repeat(chr(10), 2), 'g')
                         .regexp_replace('^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS plain_text,
       length(plain_text) AS n_chars
FROM decoded
