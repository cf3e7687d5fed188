-- uses: tidy_deals
SELECT d.*,
       regexp_replace(f.file_name, '_risk_factors\.txt$', '.txt') AS full_text_path,
       f.file_name AS risk_factors_path,
       regexp_replace(f.file_name, '_risk_factors\.txt$', '_mda.txt') AS mda_path
FROM tidy_deals d
LEFT JOIN prospectus_files f ON f.file_name = d.ticker || '_' || d.ipo_date || '_risk_factors.txt'
