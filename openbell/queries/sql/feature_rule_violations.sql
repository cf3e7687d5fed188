-- uses: build_feature_table
WITH counted AS (
    SELECT
        count(*) AS n_rows,
        count(*) FILTER (sector IS NULL OR sector IN ('Unknown', 'Other/Diversified')) AS placeholder_sector,
        count(*) - count(DISTINCT (ticker, ipo_date)) AS repeated_deal,
        count(*) FILTER (winsorized_underpricing IS NULL) AS missing_target,
        count(*) FILTER (lead_underwriter_encoded + sector_encoded + industry_encoded IS NULL) AS missing_code,
        count(*) FILTER (list_min(shares) < 0 OR list_max(shares) > 1) AS share_outside_range,
        count(*) FILTER (lm_negative_ratio IS NOT NULL AND full_text_path IS NULL) AS tone_without_text,
        count(*) FILTER (days_from_filing_to_pricing < 0) AS filed_late,
        count(*) FILTER (vix_at_pricing IS NULL) AS missing_market_state
    FROM (SELECT *, list_value(*COLUMNS('_ratio$|_uniqueness$')) AS shares FROM build_feature_table)
)
SELECT rule, n_rows, violations, violations = 0 AS passed
FROM counted UNPIVOT (violations FOR rule IN (COLUMNS(* EXCLUDE n_rows)))
