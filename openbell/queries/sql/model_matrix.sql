-- uses: build_feature_table
SELECT listing_id, ipo_date, if(ipo_date < DATE '2024-01-01', 'train', 'test') AS split,
       winsorized_underpricing AS target,
       coalesce(COLUMNS(* EXCLUDE (listing_id, ticker, company_name, ipo_date, filing_date, offer_price,
                                   first_day_return_pct, exchange_name, lead_underwriter, sector, industry, scrape_year,
                                   underpricing, first_day_close, full_text_path, risk_factors_path, mda_path,
                                   winsorized_underpricing))::DOUBLE, 0)
FROM build_feature_table
