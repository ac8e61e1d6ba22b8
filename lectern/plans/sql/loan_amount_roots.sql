-- Readable amounts with square roots.
SELECT loan_id, a AS amount, sqrt(a) AS amount_root FROM (SELECT loan_id, (CASE WHEN regexp_matches(loan_amnt, '^[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*$') THEN TRY_CAST(regexp_replace(loan_amnt, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END) AS a FROM loan_records) WHERE a IS NOT NULL
