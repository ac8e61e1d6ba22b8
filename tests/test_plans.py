"""Physical plan properties of the batch jobs: no cartesian products, no Python rows,
pruned and filtered scans of the large view table."""

import contextlib
import io

import pytest

from lectern import jobs

# Jobs that run Python on purpose: frequent-value summaries (Arrow batches) and the
# model, which is not a single DataFrame plan.
PYTHON_ALLOWED = {"approx_view_heavy_hitters", "loan_default_model"}
BATCH_JOBS = [
    "course_ranking", "course_scores", "course_completion", "course_points_distribution",
    "learner_progress", "chapter_reach", "daily_course_views", "top_viewers", "view_file_audit",
    "approx_course_viewers", "ingest_chapter_views", "distinct_chapter_views", "course_sizes",
    "courses_without_titles", "learner_visit_names", "known_learner_visits", "learner_cohorts",
    "ingest_app_logs", "log_monthly_counts", "log_month_matrix", "log_month_pivot_discovered",
    "log_times_by_level_day", "log_year_month_counts", "log_error_share_by_month",
    "log_level_counts", "log_word_counts", "exam_subject_stats", "exam_subject_year_stats",
    "exam_outcomes", "french_max_score", "modern_art_recent_results", "top_exam_result",
    "exam_pass_rates", "exam_grade_matrix", "ingest_exam_results", "exam_rows_to_json",
    "approx_exam_score_quantiles", "loan_enrichment", "ingest_loan_records", "loan_tier_summary",
    "loan_status_by_grade", "loan_amount_totals", "loan_amount_roots", "loan_issue_year_summary",
    "keyword_counts", "keyword_counts_by_file", "content_word_counts", "rare_words",
    "top_content_words", "stop_word_counts", "approx_view_heavy_hitters"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_cartesian_products_or_python_rows(spark, data_root, name):
    plan = plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan
    if name not in PYTHON_ALLOWED:
        for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
            assert node not in plan


def test_flagship_scan_is_pruned_and_filtered(spark, data_root):
    plan = plan_text(jobs.course_completion(spark, f"{data_root}/sf0.001"))
    views_scan = [block for block in plan.split("\n\n") if "chapter_views.parquet" in block][0]
    assert "ReadSchema: struct<user_id:bigint,chapter_id:int>" in views_scan
    assert "IsNotNull(user_id)" in views_scan and "IsNotNull(chapter_id)" in views_scan


def test_loan_filter_reaches_the_scan(spark, data_root):
    plan = plan_text(jobs.loan_enrichment(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(loan_status), Not(EqualTo(loan_status,Fully Paid))]" in plan
