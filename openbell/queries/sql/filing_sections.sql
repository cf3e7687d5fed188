-- uses: filing_plain_text
WITH matched AS (
    SELECT url, plain_text, 'risk_factors' AS section,
           regexp_split_to_array(spaced, '(?i)(?:ITEM\s+1A\.?\s*)?RISK\s+FACTORS') AS gaps,
           regexp_extract_all(spaced, '(?i)(?:ITEM\s+1A\.?\s*)?RISK\s+FACTORS') AS headings,
           '(?i)ITEM\s+[2-9]|MANAGEMENT.{0,10}S?\s+DISCUSSION' AS ending, spaced
    FROM (SELECT *, regexp_replace(plain_text, '\p{Z}', ' ', 'g') AS spaced FROM filing_plain_text)
    UNION ALL
    SELECT url, plain_text, 'mda',
           regexp_split_to_array(spaced, '(?i)MANAGEMENT.{0,10}S?\s+DISCUSSION\s+AND\s+ANALYSIS'),
           regexp_extract_all(spaced, '(?i)MANAGEMENT.{0,10}S?\s+DISCUSSION\s+AND\s+ANALYSIS'),
           '(?i)ITEM\s+[3-9]', spaced
    FROM (SELECT *, regexp_replace(plain_text, '\p{Z}', ' ', 'g') AS spaced FROM filing_plain_text)
),
located AS (
    SELECT *,
           [list_sum([length(piece) FOR piece IN gaps[:k] || headings[:k]]) FOR k IN range(1, len(headings) + 1)]
               AS ends,
           coalesce([ends[k] FOR k IN range(1, len(ends) + 1) IF ends[k] - length(headings[k]) > 10000][1], ends[-1])
               ::BIGINT AS opening
    FROM matched
),
cut AS (
    SELECT url, section,
           substr(plain_text, opening + 1,
                  1000 + length(regexp_split_to_array(substr(spaced, opening + 1001), ending)[1]))
               .regexp_replace('^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS body
    FROM located
)
SELECT url,
       coalesce(max(body) FILTER (section = 'risk_factors'), '') AS risk_factors,
       coalesce(max(body) FILTER (section = 'mda'), '') AS mda
FROM cut
GROUP BY url
