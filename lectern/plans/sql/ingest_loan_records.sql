-- One typed row per loan with a readable amount, term and issue date.
WITH t AS (
  SELECT loan_id, (CASE WHEN regexp_matches(loan_amnt, '^[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*$') THEN TRY_CAST(regexp_replace(loan_amnt, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END) AS loan_amount,
         CASE WHEN regexp_matches(term, '^[ \t\n\x0B\f\r]*[0-9]+ [mM][oO][nN][tT][hH][sS][ \t\n\x0B\f\r]*$') THEN TRY_CAST(regexp_extract(term, '[0-9]+') AS INTEGER) END AS term_months,
         ((CASE WHEN regexp_matches(split_part(int_rate, '%', 1), '^[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*$') THEN TRY_CAST(regexp_replace(split_part(int_rate, '%', 1), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END)) AS int_rate,
         grade, loan_status,
         CASE WHEN regexp_matches(issue_d, '^(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-([0-9]{4}|[0-9]{2})$')
              THEN make_date(CASE WHEN length(issue_d) = 6 THEN 2000 + CAST(right(issue_d, 2) AS INTEGER) ELSE CAST(right(issue_d, 4) AS INTEGER) END,
                             list_position(['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'], left(issue_d, 3)), 1) END AS issue_month,
         (CASE WHEN regexp_matches(inq_last_6mths, '^[ \t\n\x0B\f\r]*[+-]?[0-9]+[ \t\n\x0B\f\r]*$') THEN TRY_CAST(regexp_replace(inq_last_6mths, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS INTEGER) END) AS inq_last_6mths
  FROM loan_records)
SELECT DISTINCT * FROM t WHERE loan_amount IS NOT NULL AND term_months IS NOT NULL AND issue_month IS NOT NULL
