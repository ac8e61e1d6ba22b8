"""Loan export enrichment, typing, summaries and a default-risk model.

Every loan column but ``loan_id`` is text. Rows sharing a ``loan_id`` are whole copies,
so summaries de-duplicate on ``loan_id`` (one shuffle on a well-spread key) before
grouping. Derived columns are plain expressions; the synthetic draws are keyed by
``loan_id`` so that re-runs and task retries give the same values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import MONTH_ABBREVIATIONS, decimal_text, integer_text
from ..functions.synthetic import keyed_normal
from ..operators.aggregate import count_rows, count_where
from ..operators.quarantine import Split, split_valid

# Car tiers by loan amount: (lowest amount, inclusive?, car model, predicted model,
# second predicted model); the last tier takes every other amount, null included.
CAR_TIERS = (
    (25000, True, "Nissan Micra", "Nissan Kicks", "Nissan Hybrid"),
    (15000, False, "Nissan Sunny", "Nissan Terrano", "Nissan Patrol"),
    (8000, False, "Nissan NV350", "Nissan Leaf", "Nissan 370Z"),
    (None, None, "Renault Kwid", "Renault Duster", "Nissan PathFiner"),
)
GOOD_CREDIT_GRADES = ("A", "B", "C")
HORIZON_DAYS = 8650
DEFAULT_AS_OF = dt.date(2019, 3, 5)
# Seeds of the synthetic draws: defaulted and paid installments share one, age has its own.
INSTALLMENT_SEED = 6
AGE_SEED = 60
CLOSED_STATUS = "Fully Paid"
DEFAULT_STATUSES = ("Charged Off", "Default")
OPEN_STATUSES = ("Current", "In Grace Period", "Late (31-120 days)")


def loan_amount(col: str = "loan_amnt") -> Column:
    """Loan amount as a double when the text is a decimal number, else null."""
    return decimal_text(col)


def car_tier(amount: Column, field: int) -> Column:
    """One field of the amount's car tier (2 = car model, 3 and 4 = predicted models)."""
    expr = None
    for bound, inclusive, *labels in CAR_TIERS[:-1]:
        test = amount >= bound if inclusive else amount > bound
        label = labels[field - 2]
        expr = F.when(test, label) if expr is None else expr.when(test, label)
    return expr.otherwise(CAR_TIERS[-1][field])


def open_loans(loans: DataFrame) -> DataFrame:
    """Rows with a status other than fully paid (a null status is dropped too)."""
    return loans.where(F.col("loan_status") != CLOSED_STATUS)


def loan_enrichment(loans: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Open loans with term, date, installment, tier, credit and resale columns.

    The installment and age columns are synthetic normal draws keyed by ``loan_id``.
    """
    as_of_col = F.lit(as_of)
    amount = loan_amount()
    t = integer_text(F.substring("term", 1, 3))
    term_years = (t / 12).cast("int")
    issue_year = integer_text(F.substring("issue_d", 5, 6))
    installments = keyed_normal("loan_id", INSTALLMENT_SEED)
    paid = (installments + 8).cast("int")
    stored = [c for c in loans.columns if c != "inq_last_6mths"]
    base = open_loans(loans).select(
        *stored, F.col("inq_last_6mths").alias("inquiries_last_6m"),
        amount.alias("_amount"), t.alias("_t"), term_years.alias("_term_years"),
        issue_year.alias("_issue_year"))
    order = ["loan_id", "loan_amnt", "term", "int_rate", "grade", "sub_grade", "emp_title",
             "annual_inc", "issue_d", "loan_status", "purpose", "addr_state",
             "inquiries_last_6m", "desc"]
    return base.select(
        *order,
        F.date_format(as_of_col, "y-M-d").alias("run_date"),
        F.col("_term_years").alias("term_years"),
        F.col("_issue_year").alias("issue_year"),
        F.concat(F.substring("issue_d", 1, 3),
                 (F.col("_term_years") + F.col("_issue_year")).cast("string")).alias("end_label"),
        F.date_add(as_of_col, HORIZON_DAYS).alias("horizon_date"),
        F.col("_t").alias("total_installments"),
        (installments + 3).cast("int").alias("installments_defaulted"),
        paid.alias("installments_paid"),
        (F.col("_t") - paid).alias("installments_remaining"),
        car_tier(F.col("_amount"), 2).alias("car_model"),
        (keyed_normal("loan_id", AGE_SEED) + 20).cast("int").alias("age"),
        car_tier(F.col("_amount"), 3).alias("predict_model"),
        F.when(F.col("grade").isin(*GOOD_CREDIT_GRADES), "Good").otherwise("Bad")
        .alias("credit_score"),
        car_tier(F.col("_amount"), 4).alias("predict_model2"),
        (F.col("_amount") / 30).try_cast("int").alias("resale_value"))


# Loan export CSV columns written by the enrichment job.
EXPORT_CSV_COLUMNS = ("loan_id", "loan_amnt", "term", "grade", "issue_d", "loan_status",
                      "end_label", "car_model", "predict_model", "credit_score", "resale_value")

_TERM = r"(?i)^\s*([0-9]+) months\s*$"
_ISSUE = r"^(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-([0-9]{4}|[0-9]{2})\z"


def issue_month(col: str = "issue_d") -> Column:
    """First day of the issue month of 'Mon-YYYY' or 'Mon-YY' (meaning 20YY) text."""
    c = F.col(col)
    year_text = F.regexp_extract(c, _ISSUE, 2)
    year = F.when(F.length(year_text) == 2, F.lit(2000) + year_text.try_cast("int")) \
        .otherwise(year_text.try_cast("int"))
    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]),
                             F.regexp_extract(c, _ISSUE, 1)).cast("int")
    return F.when(c.rlike(_ISSUE), F.make_date(year, month, F.lit(1)))


def ingest_loan_records(loans: DataFrame, split: Split = split_valid) -> tuple[DataFrame, DataFrame]:
    """(one typed row per loan, quarantine of rows that cannot be typed, unchanged).

    Valid: a loan id, a decimal amount, a term of '<n> months' (any case, white space around) and
    an issue date 'Mon-YYYY' or 'Mon-YY'.
    """
    typed = loans.select(
        "*", loan_amount().alias("_amount"),
        F.when(F.col("term").rlike(_TERM), F.regexp_extract("term", _TERM, 1).try_cast("int"))
        .alias("_term"),
        issue_month().alias("_issue"))
    valid = F.col("loan_id").isNotNull() & F.col("_amount").isNotNull() & F.col("_term").isNotNull() & F.col("_issue").isNotNull()
    good, bad = split(typed, valid)
    rate = decimal_text(F.substring_index("int_rate", "%", 1))
    clean = good.dropDuplicates(["loan_id"]).select(
        "loan_id", F.col("_amount").alias("loan_amount"), F.col("_term").alias("term_months"),
        rate.alias("int_rate"), "grade",
        "loan_status", F.col("_issue").alias("issue_month"),
        integer_text("inq_last_6mths").alias("inq_last_6mths"))
    return clean, bad.drop("_amount", "_term", "_issue")


def distinct_loans(loans: DataFrame) -> DataFrame:
    """One row per loan_id (rows sharing an id are whole copies)."""
    return loans.dropDuplicates(["loan_id"])


def loan_tier_summary(loans: DataFrame) -> DataFrame:
    """Open loans and their total readable amount per car tier."""
    rows = open_loans(distinct_loans(loans)).select(loan_amount().alias("amount"))
    return (rows.groupBy(car_tier(F.col("amount"), 2).alias("car_model"))
            .agg(count_rows().alias("loans"), F.sum("amount").alias("total_amount")))


def loan_status_by_grade(loans: DataFrame) -> DataFrame:
    """Distinct loans per (grade, status) as stored, nulls grouped."""
    return (distinct_loans(loans).groupBy("grade", "loan_status")
            .agg(count_rows().alias("loans")))


def loan_amount_totals(loans: DataFrame) -> DataFrame:
    """Rows, rows with a readable amount, and the sum of readable amounts."""
    amount = loan_amount()
    return loans.agg(count_rows().alias("rows"), F.count(amount).alias("valid_amounts"),
                     F.sum(amount).alias("amount_total"))


def loan_amount_roots(loans: DataFrame) -> DataFrame:
    """Each readable amount with its square root."""
    rows = loans.select("loan_id", loan_amount().alias("amount")).where(F.col("amount").isNotNull())
    return rows.withColumn("amount_root", F.sqrt("amount"))


def loan_issue_year_summary(loans: DataFrame) -> DataFrame:
    """Per issue year: distinct loans, charged off or defaulted loans and their share."""
    year_text = F.regexp_extract("issue_d", r"-([0-9]{4}|[0-9]{2})\z", 1)
    year = F.when(F.length(year_text) == 2, F.lit(2000) + year_text.try_cast("int")) \
        .when(F.length(year_text) == 4, year_text.try_cast("int"))
    rows = distinct_loans(loans).select(year.alias("issue_year"), "loan_status") \
        .where(F.col("issue_year").isNotNull())
    return (rows.groupBy("issue_year")
            .agg(count_rows().alias("loans"),
                 count_where(F.col("loan_status").isin(*DEFAULT_STATUSES)).alias("charged_off"))
            .withColumn("charged_off_share", F.col("charged_off") / F.col("loans")))


def loan_installment_calendar(loans: DataFrame) -> DataFrame:
    """Per month and loan status: installments that fall due and their sum.

    Every typed loan with a rate is repaid in equal monthly installments from the month
    after its issue, as agreed then. Loans of one issue month, term and status are added up
    first, so months are made per such group and not per loan.
    """
    clean = ingest_loan_records(loans)[0].where((F.col("int_rate") >= 0) & (F.col("term_months") >= 1))
    rate, term = F.col("int_rate") / 1200, F.col("term_months")
    installment = F.when(rate == 0, F.col("loan_amount") / term).otherwise(
        F.col("loan_amount") * rate / (1 - F.pow(1 + rate, -term)))
    groups = clean.groupBy("issue_month", "term_months", "loan_status").agg(
        count_rows().alias("loans"), F.sum(installment).alias("amount"))
    due = groups.select("loan_status", "loans", "amount", F.explode(F.sequence(F.lit(1), term)).alias("number"),
                        "issue_month")
    return (due.groupBy(F.add_months("issue_month", F.col("number")).alias("due_month"), "loan_status")
            .agg(F.sum("loans").alias("installments"), F.sum("amount").alias("amount_due")))
