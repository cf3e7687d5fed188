WITH entries AS (
    SELECT chunk_id, place, entry
    FROM (SELECT chunk_id, json_extract(if(json_valid(body), body, NULL), '$.*') AS found FROM issuer_directory),
         unnest(found) WITH ORDINALITY AS e(entry, place)
)
SELECT upper(entry ->> 'ticker') AS ticker, lpad(entry ->> 'cik_str', 10, '0') AS cik, entry ->> 'title' AS title
FROM entries
WHERE json_type(entry, 'ticker') = 'VARCHAR' AND regexp_full_match(json_extract(entry, 'cik_str'), '\d{1,10}')
QUALIFY row_number() OVER (PARTITION BY upper(entry ->> 'ticker') ORDER BY chunk_id, place) = 1
