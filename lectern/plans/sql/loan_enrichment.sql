-- Enriched open loans.
WITH b AS (SELECT *, (CASE WHEN regexp_matches(loan_amnt, '^[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*$') THEN TRY_CAST(regexp_replace(loan_amnt, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END) AS a, (CASE WHEN regexp_matches(substr(term, 1, 3), '^[ \t\n\x0B\f\r]*[+-]?[0-9]+[ \t\n\x0B\f\r]*$') THEN TRY_CAST(regexp_replace(substr(term, 1, 3), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS INTEGER) END) AS t, CAST(trunc((CASE WHEN regexp_matches(substr(term, 1, 3), '^[ \t\n\x0B\f\r]*[+-]?[0-9]+[ \t\n\x0B\f\r]*$') THEN TRY_CAST(regexp_replace(substr(term, 1, 3), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS INTEGER) END) / 12) AS INTEGER) AS ty, (CASE WHEN regexp_matches(substr(issue_d, 5, 6), '^[ \t\n\x0B\f\r]*[+-]?[0-9]+[ \t\n\x0B\f\r]*$') THEN TRY_CAST(regexp_replace(substr(issue_d, 5, 6), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS INTEGER) END) AS iy,
                  (sqrt(-2.0 * ln(((CAST(('0x' || substr(md5('6:' || CAST(loan_id AS VARCHAR)), 1, 8)) AS UBIGINT) + 0.5) / 4294967296.0))) * cos(2.0 * pi() * ((CAST(('0x' || substr(md5('6:' || CAST(loan_id AS VARCHAR)), 9, 8)) AS UBIGINT) + 0.5) / 4294967296.0))) AS z6, (sqrt(-2.0 * ln(((CAST(('0x' || substr(md5('60:' || CAST(loan_id AS VARCHAR)), 1, 8)) AS UBIGINT) + 0.5) / 4294967296.0))) * cos(2.0 * pi() * ((CAST(('0x' || substr(md5('60:' || CAST(loan_id AS VARCHAR)), 9, 8)) AS UBIGINT) + 0.5) / 4294967296.0))) AS z60
           FROM loan_records WHERE loan_status <> 'Fully Paid')
SELECT loan_id, loan_amnt, term, int_rate, grade, sub_grade, emp_title, annual_inc, issue_d, loan_status, purpose,
       addr_state, inq_last_6mths AS inquiries_last_6m, "desc", '2019-3-5' AS run_date, ty AS term_years, iy AS issue_year,
       substr(issue_d, 1, 3) || CAST(ty + iy AS VARCHAR) AS end_label, DATE '2019-03-05' + 8650 AS horizon_date,
       t AS total_installments, CAST(trunc(z6 + 3) AS INTEGER) AS installments_defaulted,
       CAST(trunc(z6 + 8) AS INTEGER) AS installments_paid, t - CAST(trunc(z6 + 8) AS INTEGER) AS installments_remaining,
       CASE WHEN a >= 25000 THEN 'Nissan Micra' WHEN a > 15000 THEN 'Nissan Sunny' WHEN a > 8000 THEN 'Nissan NV350' ELSE 'Renault Kwid' END AS car_model, CAST(trunc(z60 + 20) AS INTEGER) AS age,
       CASE WHEN a >= 25000 THEN 'Nissan Kicks' WHEN a > 15000 THEN 'Nissan Terrano' WHEN a > 8000 THEN 'Nissan Leaf' ELSE 'Renault Duster' END AS predict_model,
       CASE WHEN grade IN ('A', 'B', 'C') THEN 'Good' ELSE 'Bad' END AS credit_score,
       CASE WHEN a >= 25000 THEN 'Nissan Hybrid' WHEN a > 15000 THEN 'Nissan Patrol' WHEN a > 8000 THEN 'Nissan 370Z' ELSE 'Nissan PathFiner' END AS predict_model2,
       CAST(trunc(a / 30) AS INTEGER) AS resale_value
FROM b
