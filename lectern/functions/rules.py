"""Exam pass rules and the month-number function, as column expressions and SQL functions.

The SQL functions are SQL-bodied temporary functions: Spark inlines their bodies, so
calling them by name costs nothing compared with the column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from .parsing import MONTH_NAMES

# Grade prefixes that pass: Biology needs an A; other subjects accept these prefixes.
BIOLOGY = "Biology"
PASS_PREFIXES = ("A", "B", "C")
QUALIFY_PREFIXES = ("A+", "B", "C")
BIOLOGY_PREFIXES = ("A",)
TOP_GRADE = "A+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _starts_with_any(grade: Column, prefixes: tuple[str, ...]) -> Column:
    test = grade.startswith(prefixes[0])
    for p in prefixes[1:]:
        test = test | grade.startswith(p)
    return test


def subject_rule(grade: Column | str, subject: Column | str,
                 other_prefixes: tuple[str, ...],
                 biology_prefixes: tuple[str, ...] = BIOLOGY_PREFIXES) -> Column:
    """Prefix rule: Biology grades must start with one of ``biology_prefixes``, other
    subjects with one of ``other_prefixes``. Exact and case-sensitive; null in, null out."""
    grade, subject = _col(grade), _col(subject)
    return (F.when(grade.isNull() | subject.isNull(), F.lit(None).cast("boolean"))
            .when(subject == BIOLOGY, _starts_with_any(grade, biology_prefixes))
            .otherwise(_starts_with_any(grade, other_prefixes)))


def has_passed(grade: Column | str, subject: Column | str) -> Column:
    """Passed: Biology needs an A grade; other subjects accept A, B or C."""
    return subject_rule(grade, subject, PASS_PREFIXES)


def is_qualified(grade: Column | str, subject: Column | str) -> Column:
    """Qualified: Biology needs an A grade; other subjects need A+, B or C (a plain A fails)."""
    return subject_rule(grade, subject, QUALIFY_PREFIXES)


def is_top_grade(grade: Column | str) -> Column:
    """Top grade: exactly A+."""
    return _col(grade) == TOP_GRADE


def _sql_prefix_test(prefixes: tuple[str, ...]) -> str:
    return " OR ".join(f"startswith(grade, '{p}')" for p in prefixes)


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``has_passed``, ``is_qualified`` and ``month_num`` for SQL and ``F.call_function``."""
    for name, prefixes in (("has_passed", PASS_PREFIXES), ("is_qualified", QUALIFY_PREFIXES)):
        spark.sql(f"""
            CREATE OR REPLACE TEMPORARY FUNCTION {name}(grade STRING, subject STRING)
            RETURNS BOOLEAN
            RETURN CASE WHEN grade IS NULL OR subject IS NULL THEN CAST(NULL AS BOOLEAN)
                        WHEN subject = '{BIOLOGY}' THEN {_sql_prefix_test(BIOLOGY_PREFIXES)}
                        ELSE {_sql_prefix_test(prefixes)} END""")
    months = ", ".join(f"'{m}'" for m in MONTH_NAMES)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION month_num(name STRING) RETURNS INT
        RETURN CAST(nullif(array_position(array({months}), name), 0) AS INT)""")
