-- One row for each dictionary row and category, telling whether the row is flagged with it.
UNPIVOT (
    SELECT upper(word) AS word,
           coalesce(COLUMNS('^(negative|positive|uncertainty|litigious|constraining)$') <> 0, false) AS 'lm_\1',
           if(modal IS NULL, coalesce(strong_modal <> 0, false), modal = 1) AS lm_modal_strong,
           if(modal IS NULL, coalesce(weak_modal <> 0, false), modal = 3) AS lm_modal_weak
    FROM tone_dictionary
) ON COLUMNS('lm_') INTO NAME category VALUE flagged
