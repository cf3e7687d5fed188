-- uses: clean_listings
WITH best AS (
    SELECT lower(regexp_replace(underwriter, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS firm,
           max(prestige_rank)::DOUBLE AS underwriter_rank
    FROM underwriter_ranks
    GROUP BY ALL
)
SELECT listing_id,
       ln(if(offer_size_m > -1, 1 + offer_size_m, NULL)) AS log_offer_size,
       ln(if(shares_offered > -1, 1 + shares_offered, NULL)) AS log_shares_offered,
       underwriter_rank,
       coalesce(underwriter_rank >= 8, false)::DOUBLE AS top_tier_underwriter,
       coalesce(regexp_matches(lower(company_name), 'acqui(?:sition|re)|blank[\s\p{Z}]+check|spac(?:[^\pL\pN_]|$)'),
                false)::INT AS is_spac
FROM clean_listings
LEFT JOIN best ON firm = lower(lead_underwriter)
