-- The feature table's numbers, one row per listing and column that has a value.
-- uses: build_feature_table
UNPIVOT (
    SELECT listing_id,
           COLUMNS(* EXCLUDE (listing_id, ticker, company_name, ipo_date, filing_date, exchange_name, lead_underwriter,
                              sector, industry, full_text_path, risk_factors_path, mda_path))::DOUBLE
    FROM build_feature_table
) ON COLUMNS(* EXCLUDE (listing_id)) INTO NAME feature VALUE x
