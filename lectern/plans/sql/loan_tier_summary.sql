-- Open loans and readable amounts per car tier.
WITH d AS (SELECT DISTINCT ON (loan_id) * FROM loan_records)
SELECT CASE WHEN a >= 25000 THEN 'Nissan Micra' WHEN a > 15000 THEN 'Nissan Sunny' WHEN a > 8000 THEN 'Nissan NV350' ELSE 'Renault Kwid' END AS car_model, count(*) AS loans, sum(a) AS total_amount
FROM (SELECT (CASE WHEN regexp_matches(loan_amnt, '^[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*$') THEN TRY_CAST(regexp_replace(loan_amnt, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END) AS a FROM d WHERE loan_status <> 'Fully Paid') GROUP BY 1
