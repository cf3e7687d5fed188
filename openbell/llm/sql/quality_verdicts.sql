WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
phrases AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
),
repeated_phrases AS (
    SELECT doc_id, place FROM phrases QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
),
repeated_words AS (
    SELECT doc_id, count(DISTINCT covered) AS n_covered
    FROM (SELECT doc_id, unnest(range(place - 4, place + 1)) AS covered FROM repeated_phrases)
    GROUP BY doc_id
),
judged_lines AS (
    SELECT
        doc_id,
        line,
        regexp_matches(line, '[^\x20\x09-\x0D]') AS has_word,
        has_word AND (
            len(regexp_extract_all(line, '[|•·›]| [>/] ')) >= greatest(length(line) / 30, 2)
            OR regexp_matches(line, '(?i)^[^\p{L}\p{N}_]*(home|menu|search|log ?in|sign (in|up)|(next|previous)( page)?'
                || '|back to top|read more|skip to (main )?content|share( this| on \w+)?)[^\p{L}\p{N}_]*$')
            OR length(line) <= 160 AND regexp_matches(line, '(?i)all rights reserved|cookie policy|uses? cookies'
                || '|privacy policy|terms of (use|service)|enable javascript|subscribe to our newsletter|lorem ipsum')
            OR NOT regexp_matches(line, '[.!?…]["''”’»)\]]*([\x20\x09-\x0D]|$)|[。！？؟।]')
            OR len(regexp_extract_all(line, '[#*$%&|<>!]')) >= greatest(length(line) / 10, 4)
        ) AS is_bad
    FROM (SELECT doc_id, unnest(string_split(body, chr(10))) AS line FROM texts)
),
line_totals AS (
    SELECT
        doc_id,
        count(*) FILTER (has_word) - count(DISTINCT line) FILTER (has_word) AS n_dup_lines,
        count(*) FILTER (is_bad)::INTEGER AS n_removed_lines,
        coalesce(sum(length(line) + 1) FILTER (NOT is_bad) - 1, 0) AS kept_chars,
        coalesce(1 - kept_chars / nullif(sum(length(line) + 1) - 1, 0), 0) AS lost_share
    FROM judged_lines
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    n_dup_lines,
    coalesce(n_covered, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed AND lost_share <= 0.3 AS kept,
    n_removed_lines,
    lost_share
FROM texts JOIN line_totals USING (doc_id) LEFT JOIN repeated_words USING (doc_id)
