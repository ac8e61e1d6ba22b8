"""Single documents of extreme size or shape, within seconds. All texts are made up for the tests."""

import time
import tracemalloc

import pytest

from lectern.llm import html_text, personal_data, repeats
from lectern.llm.decontaminate import find_leaks
from lectern.llm.html_blocks import blocks
from lectern.llm.jaccard import keep_one_of_each


@pytest.fixture(autouse=True)
def limits():
    """Half a minute and 1.5 GB are far below what quadratic work on these texts would take."""
    tracemalloc.start()
    start = time.monotonic()
    yield
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert time.monotonic() - start < 30 and peak < 1.5e9


@pytest.mark.parametrize("tag", ["<div>", "<div class='c{} side'>", "<div></p>"])
def test_pages_of_tags_that_are_never_closed(tag):
    page = "".join(tag.replace("{}", str(i)) + "text" for i in range(50_000))
    found = blocks(page, html_text.path_places)
    assert len(found) == 50_000 and found[-1].text == "text"


def test_logs_of_many_addresses():
    log = "".join(f"10.0.{i % 256}.7 GET /a?id={i} from user{i}@example.org, card 4111 1111 1111 1111\n" for i in range(30_000))
    fixed = personal_data.fixed_spans(log)
    assert len(fixed) == 90_000
    assert len(personal_data.candidates(log, fixed)) < 30_000


def test_spans_in_use():
    taken = personal_data.Taken([(5, 8), (1, 3), (7, 12)])
    free = [(a, b) for a in range(15) for b in range(a + 1, 15) if not taken.overlaps(a, b)]
    assert free == [(a, b) for a in range(15) for b in range(a + 1, 15) if not {*range(a, b)} & {1, 2, *range(5, 12)}]
    taken.add(3, 5)
    assert taken.overlaps(4, 5) and taken.overlaps(0, 2) and not taken.overlaps(0, 1) and not taken.overlaps(12, 13)


def test_one_character_ten_million_times():
    assert sum(windows for _, windows, *_ in repeats.pieces(b"a" * 10_000_000)) == 10_000_000 - 199


def test_short_benchmark_items_are_found_as_they_are(spark):
    items = spark.createDataFrame([(1, "Who  painted Guernica Castle?"), (2, "世界上最高的山峰是哪一座"), (3, "Yes"), (4, "who painted guernica castle?")],
                                  "item_id long, text string")
    docs = spark.createDataFrame([(1, "ask: who painted\nguernica castle? now"), (2, "请问世界上最高的山峰是哪一座呢"), (3, "yes"), (4, None),
                                  (5, "xwho painted guernica castle?")], "doc_id long, text string")
    assert sorted((r.doc_id, r.item_id, r.score) for r in find_leaks(docs, items).collect()) == [(1, 1, 1.0), (1, 4, 1.0), (2, 2, 1.0)]


def test_documents_that_share_an_id_are_judged_by_their_texts(spark):
    same = "one two three four five six seven eight nine ten"
    rows = [(1, same), (2, same), (2, "a text of its own that has nothing in common"), (None, same), (None, "alone without an id or a copy"),
            (None, "alone without an id or a copy"), (7, None), (8, "")]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [rows[0], rows[2], rows[4], rows[6], rows[7]], key=str)
