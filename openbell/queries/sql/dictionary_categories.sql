-- uses: dictionary_flags
SELECT DISTINCT category, word FROM dictionary_flags WHERE flagged AND word IS NOT NULL
