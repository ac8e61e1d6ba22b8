"""Entry points: each reads the tables it needs from a table folder and returns one report.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds one
``<table>.parquet`` per table, and returns a DataFrame. Most only plan their work; some
run Spark jobs first, to check sizes or to write. Jobs that produce tables or exports
write them to the folders they are given, else to a new folder below
``spark.checkpoint.dir``, and return the table read back.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators.quarantine import Split, stage_valid
from .plans import audience, courses, deliveries, exams, learners, loan_model, loans, logs, phrases, text
from .session import new_run_folder
from .sources.files import (read_csv_with_header, read_file_lines, read_text_lines, read_word_list, write_csv,
                            write_json, write_table)
from .sources.tables import read_table
from .streaming.jobs import (approx_view_heavy_hitters, live_level_totals,
                             log_event_time_monitor, log_level_monitor, log_stream_ingest,
                             log_tumbling_counts, trending_views, trending_views_live_updates,
                             view_sliding_totals, view_stream_ingest)

# Stream jobs run over a table's files to completion; their live forms are the
# ``start_*`` functions of ``lectern.streaming.jobs``. The heavy-hitter report reads the
# whole view table as a batch.
STREAM_JOBS = (live_level_totals, log_event_time_monitor, log_level_monitor, log_stream_ingest,
               log_tumbling_counts, trending_views, trending_views_live_updates,
               view_sliding_totals, view_stream_ingest)
BATCH_OVER_STREAM_TABLES = (approx_view_heavy_hitters,)


def _views(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chapter_views")


def _chapters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chapters")


def _written(df: DataFrame, output: str | None, name: str = "table") -> DataFrame:
    output = output or new_run_folder(df.sparkSession, name)
    write_table(df, output)
    return df.sparkSession.read.schema(df.schema).parquet(output)


def _ingested(tables: tuple[DataFrame, DataFrame], output: str | None, quarantine: str | None, name: str) -> DataFrame:
    """Write the rows set aside and the clean table; return the latter."""
    clean, bad = tables
    write_table(bad, quarantine or new_run_folder(bad.sparkSession, f"{name}-quarantine"))
    return _written(clean, output, name)


# Courses ---------------------------------------------------------------------------

def course_ranking(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Flagship: titled courses ranked by completion score (also written to ``output``)."""
    ranking = courses.course_ranking(_views(spark, data_dir), _chapters(spark, data_dir),
                                     read_table(spark, data_dir, "course_titles"))
    return _written(ranking, output)


def course_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completion score of every viewed course, titled or not."""
    return courses.course_scores(_views(spark, data_dir), _chapters(spark, data_dir))


def course_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per viewer and course, the share of the course's chapters seen."""
    return courses.course_completion(_views(spark, data_dir), _chapters(spark, data_dir))


def course_points_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per course, viewers in each completion points tier."""
    return courses.course_points_distribution(_views(spark, data_dir), _chapters(spark, data_dir))


def learner_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per viewer, courses started and nearly finished, and points earned."""
    return courses.learner_progress(_views(spark, data_dir), _chapters(spark, data_dir))


def chapter_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chapter, view rows and distinct viewers."""
    return courses.chapter_reach(_views(spark, data_dir))


def daily_course_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per course and day, view rows and distinct viewers."""
    return courses.daily_course_views(_views(spark, data_dir), _chapters(spark, data_dir))


def top_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most active viewers."""
    return courses.top_viewers(_views(spark, data_dir))


def view_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered view file: rows, repeats, missing ids and late rows."""
    return courses.view_file_audit(_views(spark, data_dir))


def approx_course_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct viewers per course."""
    return courses.approx_course_viewers(_views(spark, data_dir), _chapters(spark, data_dir))


def ingest_chapter_views(spark: SparkSession, data_dir: str, output: str | None = None,
                         quarantine: str | None = None) -> DataFrame:
    """Clean views table; bad rows go to ``quarantine``."""
    return _ingested(courses.ingest_chapter_views(_views(spark, data_dir), _chapters(spark, data_dir), stage_valid), output, quarantine, "chapter-views")


def related_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per course, the other courses its viewers watched, closest first."""
    return courses.related_courses(_views(spark, data_dir), _chapters(spark, data_dir))


def course_drop_off(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewers of each chapter and how many of them stopped there."""
    return courses.course_drop_off(_views(spark, data_dir), _chapters(spark, data_dir))


def common_course_paths(spark: SparkSession, data_dir: str, one_in: int = 20) -> DataFrame:
    """Orders in which many people take courses."""
    return courses.common_paths(_views(spark, data_dir), _chapters(spark, data_dir), one_in)


def active_viewers_by_day(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Exact viewers of the 1, 7 and 30 days up to each date.

    The table behind it, which ``audience.viewers_between`` reads for any other span, goes to ``output``."""
    return audience.active_viewers(_written(audience.returning_viewers(_views(spark, data_dir)), output, "returning-viewers"))


def fatal_error_impact(spark: SparkSession, data_dir: str, seconds: int = 3600) -> DataFrame:
    """Views and viewers in the hours before and after each fatal application error."""
    return audience.failure_impact(logs.ingest_app_logs(_app_logs(spark, data_dir))[0], _views(spark, data_dir), seconds=seconds)


def viewing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each viewer's sittings: views with pauses of at most 30 minutes."""
    return courses.viewing_sessions(_views(spark, data_dir))


def distinct_chapter_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct (viewer, chapter)."""
    return courses.distinct_chapter_views(_views(spark, data_dir))


def course_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chapters per course in the catalogue."""
    return courses.course_sizes(_chapters(spark, data_dir))


def courses_without_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored courses missing from the title file."""
    return courses.courses_without_titles(_views(spark, data_dir), _chapters(spark, data_dir),
                                          read_table(spark, data_dir, "course_titles"))


# Learners --------------------------------------------------------------------------

def learner_visit_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per viewer with the upper-cased learner name or BLANK."""
    return learners.learner_visit_names(_views(spark, data_dir),
                                        read_table(spark, data_dir, "learners"))


def known_learner_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of registered learners with names as stored."""
    return learners.known_learner_visits(_views(spark, data_dir),
                                         read_table(spark, data_dir, "learners"))


def learner_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sign-up month, learners and active learners."""
    return learners.learner_cohorts(read_table(spark, data_dir, "learners"),
                                    _views(spark, data_dir))


# Logs ------------------------------------------------------------------------------

def _app_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_logs")


def ingest_app_logs(spark: SparkSession, data_dir: str, output: str | None = None,
                    quarantine: str | None = None) -> DataFrame:
    """Typed log table; unusable rows go to ``quarantine``."""
    return _ingested(logs.ingest_app_logs(_app_logs(spark, data_dir), stage_valid), output, quarantine, "app-logs")


def log_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows per level and month name, in calendar order."""
    return logs.log_monthly_counts(_app_logs(spark, data_dir))


def log_month_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level by month matrix, twelve zero-filled columns."""
    return logs.log_month_matrix(_app_logs(spark, data_dir))


def log_month_pivot_discovered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level by month matrix with months found from the data."""
    return logs.log_month_pivot_discovered(_app_logs(spark, data_dir))


def log_times_by_level_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted log times per level and day."""
    return logs.log_times_by_level_day(_app_logs(spark, data_dir))


def log_times_by_level_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted log times per level and hour."""
    return logs.log_times_by_level_hour(_app_logs(spark, data_dir))


def log_year_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows per level, year and month."""
    return logs.log_year_month_counts(_app_logs(spark, data_dir))


def log_error_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of ERROR and FATAL rows per month."""
    return logs.log_error_share_by_month(_app_logs(spark, data_dir))


def log_monthly_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines per level and month name from the log written out as plain CSV text."""
    raw = _app_logs(spark, data_dir)
    lines = raw.select(F.concat(F.coalesce("level", F.lit("")), F.lit(","), F.coalesce("datetime", F.lit(""))).alias("value"))
    folder = new_run_folder(spark, "log-text")
    lines.write.text(folder)
    return logs.log_monthly_counts(logs.log_rows_from_lines(read_text_lines(spark, folder)))


def log_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log lines per level prefix."""
    return logs.log_level_counts(read_table(spark, data_dir, "log_lines").select("value"))


def log_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Space-separated tokens of raw log lines longer than one character."""
    return logs.log_word_counts(read_table(spark, data_dir, "log_lines").select("value"))


# Exams -----------------------------------------------------------------------------

def _exams(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "exam_results")


def exam_subject_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score range and per-year mean and stddev columns per subject."""
    return exams.exam_subject_stats(_exams(spark, data_dir))


def exam_subject_stats_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The subject statistics of 2003 to 2012, stated as SQL over a named view."""
    return exams.exam_subject_stats_sql(spark, _exams(spark, data_dir), range(2003, 2013))


def exam_subject_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and stddev per subject and year, long form."""
    return exams.exam_subject_year_stats(_exams(spark, data_dir))


def exam_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every result with top-grade, qualified and passed flags."""
    return exams.exam_outcomes(_exams(spark, data_dir))


def french_max_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest French score, via SQL over a named view."""
    return exams.french_max_score(spark, _exams(spark, data_dir))


def modern_art_recent_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modern Art results from 2007 on."""
    return exams.modern_art_recent_results(_exams(spark, data_dir))


def top_exam_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single best result."""
    return exams.top_exam_result(_exams(spark, data_dir))


def exam_pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass rate per subject and year."""
    return exams.exam_pass_rates(_exams(spark, data_dir))


def exam_grade_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subject by grade counts."""
    return exams.exam_grade_matrix(_exams(spark, data_dir))


def ingest_exam_results(spark: SparkSession, data_dir: str, output: str | None = None,
                        quarantine: str | None = None) -> DataFrame:
    """Typed valid results; invalid rows go to ``quarantine``."""
    return _ingested(exams.ingest_exam_results(_exams(spark, data_dir), stage_valid), output, quarantine, "exam-results")


def exam_rows_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON object string per result."""
    return exams.exam_rows_to_json(_exams(spark, data_dir))


def exam_json_round_trip(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Results written as JSON files to a new folder (under the checkpoint root by
    default) and read back with the declared schema."""
    target = folder or new_run_folder(spark, "exam-json")
    return exams.exam_json_round_trip(spark, _exams(spark, data_dir), target)


def approx_exam_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile score per subject."""
    return exams.approx_exam_score_quantiles(_exams(spark, data_dir))


# Loans -----------------------------------------------------------------------------

def _loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_records")


def loan_enrichment(spark: SparkSession, data_dir: str, csv_folder: str | None = None,
                    json_folder: str | None = None, as_of=loans.DEFAULT_AS_OF) -> DataFrame:
    """Enriched open loans; exported as CSV (chosen columns) and JSON (all)."""
    enriched = loans.loan_enrichment(_loans(spark, data_dir), as_of)
    write_csv(enriched, csv_folder or new_run_folder(spark, "loans-csv"), loans.EXPORT_CSV_COLUMNS)
    write_json(enriched, json_folder or new_run_folder(spark, "loans-json"))
    return enriched


def ingest_loan_records(spark: SparkSession, data_dir: str, output: str | None = None,
                        quarantine: str | None = None) -> DataFrame:
    """One typed row per loan; untypable rows go to ``quarantine``."""
    return _ingested(loans.ingest_loan_records(_loans(spark, data_dir), stage_valid), output, quarantine, "loan-records")


def loan_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open loans and amounts per car tier."""
    return loans.loan_tier_summary(_loans(spark, data_dir))


def loan_status_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans per grade and status."""
    return loans.loan_status_by_grade(_loans(spark, data_dir))


def loan_amount_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and readable amount total."""
    return loans.loan_amount_totals(_loans(spark, data_dir))


def loan_amount_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable amounts with square roots."""
    return loans.loan_amount_roots(_loans(spark, data_dir))


def loan_issue_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans and charged-off share per issue year."""
    return loans.loan_issue_year_summary(_loans(spark, data_dir))


def loan_installment_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Installments due and their sum per month and loan status."""
    return loans.loan_installment_calendar(_loans(spark, data_dir))


def loan_default_model(spark: SparkSession, data_dir: str, report_folder: str | None = None,
                       model_folder: str | None = None) -> DataFrame:
    """Default probability of every open loan from a model trained on finished loans.

    The model's ROC AUC on the labelled loans is written to ``report_folder`` as a one-row
    JSON file; with ``model_folder`` the fitted pipeline is
    saved there (Spark ML format) for later scoring with ``PipelineModel.load``.
    """
    records = _loans(spark, data_dir)
    model, auc = loan_model.train_default_model(records)
    write_json(spark.createDataFrame([(auc,)], "area_under_roc double"),
               report_folder or new_run_folder(spark, "default-model-report"))
    if model_folder is not None:
        model.write().overwrite().save(model_folder)
    return loan_model.score_open_loans(model, records)


# Text ------------------------------------------------------------------------------

def _subtitles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subtitle_lines")


def keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed keyword counts over subtitles, by word."""
    return text.keyword_counts(_subtitles(spark, data_dir))


def keyword_counts_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed keyword counts per subtitle file."""
    return text.keyword_counts_by_file(_subtitles(spark, data_dir))


def subtitle_search_index(spark: SparkSession, data_dir: str, stop_list_path: str | None = None) -> DataFrame:
    """Weight of every content word in every subtitle file."""
    return text.subtitle_search_index(_subtitles(spark, data_dir), _stop_list(spark, data_dir, stop_list_path))


def subtitle_phrase_search(spark: SparkSession, data_dir: str, listed: Sequence[str] = phrases.DEFAULT_PHRASES,
                           index: str | None = None) -> DataFrame:
    """Where the listed phrases are said. The word index is written to ``index``, a new folder."""
    index = index or new_run_folder(spark, "phrase-index")
    phrases.write_phrase_index(_subtitles(spark, data_dir), index)
    return phrases.find_phrases(spark.read.parquet(index), listed)


def _stop_list(spark: SparkSession, data_dir: str, stop_list_path: str | None) -> DataFrame:
    if stop_list_path is not None:
        return read_word_list(spark, stop_list_path)
    return read_table(spark, data_dir, "boring_words")


def content_word_counts(spark: SparkSession, data_dir: str,
                        stop_list_path: str | None = None) -> DataFrame:
    """Counts of subtitle words not on the stop list (the ``boring_words`` table, or a
    one-word-per-line text file at ``stop_list_path``)."""
    return text.content_word_counts(_subtitles(spark, data_dir),
                                    _stop_list(spark, data_dir, stop_list_path))


def rare_words(spark: SparkSession, data_dir: str, stop_list_path: str | None = None) -> DataFrame:
    """The 50 rarest content words."""
    return text.rare_words(_subtitles(spark, data_dir), _stop_list(spark, data_dir, stop_list_path))


def top_content_words(spark: SparkSession, data_dir: str,
                      stop_list_path: str | None = None) -> DataFrame:
    """The 50 most frequent content words."""
    return text.top_content_words(_subtitles(spark, data_dir),
                                  _stop_list(spark, data_dir, stop_list_path))


def stop_word_counts(spark: SparkSession, data_dir: str,
                     stop_list_path: str | None = None) -> DataFrame:
    """The 50 rarest stop-list words used in the subtitles."""
    return text.stop_word_counts(_subtitles(spark, data_dir),
                                 _stop_list(spark, data_dir, stop_list_path))


# Ingest from delivered files ---------------------------------------------------------

def ingest_view_files(spark: SparkSession, view_glob: str, catalogue_dir: str,
                      output: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Clean views from header-less view CSV files (``views-*.csv``: viewer, chapter, time),
    checked against the chapter catalogue of ``catalogue_dir``; bad lines keep their text."""
    return _ingested(deliveries.views_from_lines(read_file_lines(spark, view_glob), _chapters(spark, catalogue_dir), stage_valid),
                     output, quarantine, "view-files")


def _delivered(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The stored lines of the delivered files whose names match a pattern."""
    return read_table(spark, data_dir, "course_files").where(F.col("file_name").rlike(name))


def view_file_ingest_csv(spark: SparkSession, data_dir: str, output: str | None = None,
                         quarantine: str | None = None) -> DataFrame:
    """Clean views from the delivered view file lines; bad lines go to ``quarantine`` unchanged."""
    return _ingested(deliveries.views_from_lines(_delivered(spark, data_dir, deliveries.VIEW_FILES),
                                                 _chapters(spark, data_dir), stage_valid), output, quarantine, "delivered-views")


def course_ranking_files(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The course ranking from the lines of delivered view, chapter and title files."""
    views = deliveries.id_pairs(_delivered(spark, data_dir, deliveries.VIEW_FILES), "user_id", "long", "chapter_id")
    chapters = deliveries.id_pairs(_delivered(spark, data_dir, r"^chapters\.csv\z"), "chapter_id", "int", "course_id")
    titles = deliveries.titles_from_lines(_delivered(spark, data_dir, r"^titles\.csv\z"))
    return _written(courses.course_ranking(views, chapters, titles), output, "course-ranking-files")


def ingest_app_log_csv(spark: SparkSession, path: str, output: str | None = None,
                       quarantine: str | None = None, multi_line: bool = False) -> DataFrame:
    """Typed logs from concatenated log CSV files read with a header and all-text columns.

    ``multi_line``, here and below, lets quoted values hold line breaks; a file is one task then."""
    raw = read_csv_with_header(spark, path, multi_line).select("level", "datetime")
    return _ingested(logs.ingest_app_logs(raw, stage_valid), output, quarantine, "log-files")


def log_monthly_report_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Log rows per level and month, with the month's number, asked in SQL over log CSV files."""
    return logs.log_monthly_counts_sql(spark, read_csv_with_header(spark, path, multi_line).select("level", "datetime"))


def _with_id(ingest: Callable[[DataFrame, Split], tuple[DataFrame, DataFrame]], raw: DataFrame,
             key: str) -> tuple[DataFrame, DataFrame]:
    """Ingest rows whose id is text; the rows set aside keep the id as it was written."""
    clean, bad = ingest(raw.withColumn("_id_text", F.col(key)).withColumn(key, F.col(key).try_cast("long")), stage_valid)
    return clean, bad.withColumn(key, F.col("_id_text")).drop("_id_text")


def ingest_exam_csv(spark: SparkSession, path: str, output: str | None = None,
                    quarantine: str | None = None, multi_line: bool = False) -> DataFrame:
    """Typed exam results from CSV files read with a header and no type inference."""
    raw = read_csv_with_header(spark, path, multi_line).select("student_id", "subject", "year", "score", "grade")
    return _ingested(_with_id(exams.ingest_exam_results, raw, "student_id"), output, quarantine, "exam-files")


def ingest_loan_csv(spark: SparkSession, path: str, output: str | None = None,
                    quarantine: str | None = None) -> DataFrame:
    """One typed row per loan from loan export CSV files (header, all text)."""
    raw = read_csv_with_header(spark, path)
    return _ingested(_with_id(loans.ingest_loan_records, raw, "loan_id"), output, quarantine, "loan-files")
