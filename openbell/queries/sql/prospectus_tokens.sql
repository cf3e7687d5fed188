-- Every token of every stored text, with its place in reading order.
SELECT *
FROM (SELECT file_name, unnest(runs) AS token, generate_subscripts(runs, 1) AS place
      FROM (SELECT file_name, regexp_extract_all(lower(body), '[\pL\pN_]+') AS runs FROM prospectus_files))
WHERE NOT regexp_full_match(token, '\p{Nd}+')
