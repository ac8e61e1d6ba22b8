-- Loans and charged-off share per issue year.
WITH d AS (SELECT DISTINCT ON (loan_id) * FROM loan_records)
SELECT issue_year, count(*) AS loans, count(*) FILTER (WHERE loan_status IN ('Charged Off', 'Default')) AS charged_off,
       count(*) FILTER (WHERE loan_status IN ('Charged Off', 'Default')) / count(*) AS charged_off_share
FROM (SELECT loan_status, CASE WHEN regexp_matches(issue_d, '-[0-9]{4}$') THEN CAST(right(issue_d, 4) AS INTEGER)
                              WHEN regexp_matches(issue_d, '-[0-9]{2}$') THEN 2000 + CAST(right(issue_d, 2) AS INTEGER) END AS issue_year
      FROM d) WHERE issue_year IS NOT NULL GROUP BY 1
