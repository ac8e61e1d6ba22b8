-- Rows and readable amount total.
SELECT count(*) AS rows, count((CASE WHEN regexp_matches(loan_amnt, '^[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*$') THEN TRY_CAST(regexp_replace(loan_amnt, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END)) AS valid_amounts, sum((CASE WHEN regexp_matches(loan_amnt, '^[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*$') THEN TRY_CAST(regexp_replace(loan_amnt, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END)) AS amount_total FROM loan_records
