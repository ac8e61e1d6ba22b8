"""Laws the reports obey, and parsers checked against plain-Python references."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lectern import jobs
from lectern.functions.parsing import decimal_text, integer_text
from lectern.functions.text import keyword_tokens
from lectern.plans import courses, logs, text
from tests.oracle import normalized

SPACE = " \t\n\x0b\f\r"


def test_month_matrix_rows_sum_to_usable_rows(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/odd/app_logs.parquet")
    matrix = logs.log_month_matrix(raw)
    months = [c for c in matrix.columns if c != "level"]
    sums = matrix.select("level", sum(F.col(m) for m in months).alias("cells"))
    usable = logs.usable_logs(raw).groupBy("level").count()
    joined = sums.join(usable, "level", "full")
    assert joined.where(F.col("cells").isNull() | (F.col("cells") != F.col("count"))).count() == 0


def test_keep_and_drop_split_the_tokens(spark, data_root):
    d = f"{data_root}/odd"
    lines = spark.read.parquet(f"{d}/subtitle_lines.parquet")
    stop = spark.read.parquet(f"{d}/boring_words.parquet")
    kept = text.listed_word_counts(lines, stop, "keep").agg(F.sum("occurrences")).first()[0] or 0
    dropped = text.listed_word_counts(lines, stop, "drop").agg(F.sum("occurrences")).first()[0] or 0
    assert kept + dropped == keyword_tokens(lines).count()


def test_repartitioning_changes_nothing(spark, data_root):
    d = f"{data_root}/sf0.001"
    views = spark.read.parquet(f"{d}/chapter_views.parquet")
    chapters = spark.read.parquet(f"{d}/chapters.parquet")
    titles = spark.read.parquet(f"{d}/course_titles.parquet")
    once = courses.course_ranking(views, chapters, titles).collect()
    again = courses.course_ranking(views.repartition(13, "user_id"), chapters.repartition(3),
                                   titles).collect()
    assert normalized(once) == normalized(again)


def test_chapter_reach_laws(spark, data_root):
    d = f"{data_root}/odd"
    reach = jobs.chapter_reach(spark, d)
    assert reach.where(F.col("viewers") > F.col("views")).count() == 0
    views = spark.read.parquet(f"{d}/chapter_views.parquet")
    assert reach.agg(F.sum("views")).first()[0] == views.where("chapter_id IS NOT NULL").count()


def _py_integer(s):
    if s is None or not re.fullmatch(f"[{SPACE}]*[+-]?[0-9]+[{SPACE}]*", s):
        return None
    v = int(s.strip(SPACE))
    return v if -2 ** 31 <= v < 2 ** 31 else None


def _py_decimal(s):
    if s is None or not re.fullmatch(f"[{SPACE}]*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?[{SPACE}]*", s):
        return None
    return float(s.strip(SPACE))


TEXT = st.lists(st.one_of(st.none(), st.text(alphabet="0123456789+-.eE ,\tabO", max_size=8)),
                min_size=1, max_size=200)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=TEXT)
def test_number_parsers_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = df.select(integer_text("t").alias("i"), decimal_text("t").alias("d")).collect()
    assert [r.i for r in got] == [_py_integer(v) for v in values]
    assert [r.d for r in got] == [_py_decimal(v) for v in values]


WORDS = st.lists(st.text(alphabet="ab C'-é\t1", max_size=12), min_size=1, max_size=50)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=WORDS)
def test_tokenizer_matches_python(spark, lines):
    df = spark.createDataFrame([(line,) for line in lines], "value string")
    got = sorted(r.word for r in keyword_tokens(df).collect())
    want = []
    for line in lines:
        cleaned = re.sub(f"[^a-zA-Z{SPACE}]", "", line).lower()
        want += [t for t in cleaned.split(" ") if t.strip(SPACE)]
    assert got == sorted(want)


def test_heavy_hitters_against_exact_counts(spark, data_root):
    from lectern.operators.heavy_hitters import error_share, frequent_values
    for folder in ("sf0.01", "odd"):
        records = spark.read.parquet(f"{data_root}/{folder}/view_records.parquet")
        exact = {r.record_value: r["count"] for r in
                 records.where("record_value IS NOT NULL").groupBy("record_value").count().collect()}
        n = sum(exact.values())
        for tracked in (10_000, 600):
            got = {r.record_value: r.estimated_records
                   for r in frequent_values(records, "record_value", 0.01, tracked).collect()}
            assert {v for v, c in exact.items() if c >= 0.01 * n} <= set(got)
            assert all(exact[v] >= (0.01 - error_share(tracked)) * n for v in got)
            assert all(0 <= got[v] - exact[v] <= error_share(tracked) * n for v in got)
        got = jobs.approx_view_heavy_hitters(spark, f"{data_root}/{folder}").collect()
        assert all(abs(r.estimated_records - exact[r.record_value]) <= 0.001 * n for r in got)
        assert not {r.record_value for r in got} & {v for v, c in exact.items() if c < 0.005 * n}


def test_json_rows_parse_back_to_the_input(spark, data_root):
    from lectern.plans.exams import EXAM_JSON_SCHEMA
    d = f"{data_root}/odd"
    rows = jobs.exam_rows_to_json(spark, d)
    parsed = rows.select(F.from_json("value", EXAM_JSON_SCHEMA).alias("r")).select("r.*")
    original = spark.read.parquet(f"{d}/exam_results.parquet")
    assert parsed.exceptAll(original).count() == 0 and original.exceptAll(parsed).count() == 0
    assert rows.where(F.col("value").contains(":null") | F.col("value").contains(" ")).where(
        ~F.col("value").rlike('"[^"]* [^"]*"')).count() == 0


def test_default_model_holds_up_on_unseen_loans(spark, data_root):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from lectern.plans.loan_model import default_model_pipeline, labelled_loans
    labelled = labelled_loans(spark.read.parquet(f"{data_root}/sf0.1/loan_records.parquet"))
    train, held_out = labelled.randomSplit([0.7, 0.3], seed=11)
    model = default_model_pipeline().fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(held_out))
    assert auc >= 0.62


def test_shuffled_joins_on_a_hot_chapter_match_broadcast_joins(spark, data_root, monkeypatch):
    import lectern.plans.courses as course_plans
    d = f"{data_root}/sf0.01"
    views = spark.read.parquet(f"{d}/chapter_views.parquet")
    chapters = spark.read.parquet(f"{d}/chapters.parquet")
    hot = chapters.select("chapter_id").orderBy("chapter_id").first()[0]
    # extra views of one chapter by new users, so that it holds a third of all rows
    extra = views.limit(views.count() // 2).select(
        (F.col("user_id") + 10_000_000).alias("user_id"), F.lit(hot).alias("chapter_id"),
        "viewed_at", "source_file")
    skewed = views.unionByName(extra)
    want = normalized(course_plans.course_scores(skewed, chapters).collect())
    monkeypatch.setattr(course_plans, "broadcast_if_small", lambda df, *a, **k: df)
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB"}
    old = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        plan = course_plans.course_scores(skewed, chapters)
        got = normalized(plan.collect())
        import contextlib
        import io
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            plan.explain()
        assert "SortMergeJoin" in out.getvalue() and "BroadcastHashJoin" not in out.getvalue()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert got == want


def _brute_force_ranking(views, chapters, titles):
    pairs = {(u, c) for u, c in views if u is not None and c is not None}
    total = {}
    for _, course in chapters:
        total[course] = total.get(course, 0) + 1
    seen = {}
    for user, chapter in pairs:
        for ch, course in chapters:
            if ch == chapter:
                seen[(user, course)] = seen.get((user, course), 0) + 1
    score = {}
    for (user, course), n in seen.items():
        ratio = n / total[course]
        points = 10 if ratio > 0.9 else 4 if ratio > 0.5 else 2 if ratio > 0.25 else 0
        score[course] = score.get(course, 0) + points
    titled = {c: t for c, t in titles}
    ranked = sorted((c for c in score if c in titled), key=lambda c: (-score[c], c))
    return [(c, titled[c], score[c], i + 1) for i, c in enumerate(ranked)]


IDS = st.one_of(st.none(), st.integers(min_value=1, max_value=6))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(views=st.lists(st.tuples(IDS, IDS), max_size=40),
       chapters=st.lists(st.tuples(st.integers(1, 6), st.integers(1, 4)), min_size=1, max_size=12),
       titled=st.sets(st.integers(1, 4)))
def test_ranking_matches_brute_force(spark, views, chapters, titled):
    from lectern.plans import courses as course_plans
    titles = [(c, f"Course {c}") for c in sorted(titled)]
    v = spark.createDataFrame(views, "user_id bigint, chapter_id int")
    c = spark.createDataFrame(chapters, "chapter_id int, course_id int")
    t = spark.createDataFrame(titles, "course_id int, title string")
    got = [tuple(r) for r in course_plans.course_ranking(v, c, t).orderBy("position").collect()]
    assert got == _brute_force_ranking(views, chapters, titles)
