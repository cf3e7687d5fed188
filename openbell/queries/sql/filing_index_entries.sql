WITH newest AS (
    SELECT cik, arg_max(body, fetched_at) AS body
    FROM filing_indexes
    WHERE json_type(if(json_valid(body), body, NULL)) = 'OBJECT'
    GROUP BY cik
),
arrays AS (
    SELECT cik,
           json_extract_string(body, '$.filings.recent.form[*]') AS forms,
           json_extract_string(body, '$.filings.recent.filingDate[*]') AS dates,
           json_extract_string(body, '$.filings.recent.accessionNumber[*]') AS numbers,
           json_extract_string(body, '$.filings.recent.primaryDocument[*]') AS docs
    FROM newest
)
SELECT cik, i::INT AS entry_no, forms[i + 1] AS form_type,
       try_cast(regexp_extract(dates[i + 1], '^\d{4}-\d\d-\d\d$') AS DATE) AS filing_date,
       numbers[i + 1] AS accession_number, docs[i + 1] AS primary_doc
FROM arrays, unnest(range(least(len(forms), len(dates), len(numbers), len(docs)))) AS places(i)
