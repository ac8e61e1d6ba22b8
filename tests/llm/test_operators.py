"""Corpus operators against brute force, exact round trips and worked answers.

All texts are made up for the tests.
"""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from lectern.llm import (decontaminate, html_text, jaccard, language_model, licenses, personal_data, quality, repeats,
                         tokens, url_filter)
from lectern.llm.html_blocks import blocks

GAPS = r"[^\x20\x09-\x0D]+"


def _words(text):
    return re.findall(GAPS, "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


@pytest.fixture(scope="module")
def docs(spark):
    """Random texts with copies, near copies, shared passages, odd rows and clashing columns."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdeéßo", k=rng.randrange(1, 8))) for _ in range(400)] + ["The", "and", "of"] * 30

    def text(n):
        return " ".join(rng.choices(vocabulary, k=n))

    passage = text(60)
    rows = [text(rng.randrange(1, 150)) for _ in range(40)]
    rows += [rows[3], rows[3], rows[3].upper(), None, "", " \n\t ", "one", "one", "a b c d", "aaaa" * 200, "und " * 300, "b" * 250, "xyz" * 70]
    rows += [text(20) + " " + passage + "\n" + text(20) for _ in range(6)]
    near = text(120).split()
    for _ in range(12):
        copy = list(near)
        copy[rng.randrange(120)] = "changed"
        copy[rng.randrange(120)] = text(1)
        rows.append(" ".join(copy))
    return spark.createDataFrame([(i, t, "x", t) for i, t in enumerate(rows)],
                                 "doc_id long, text string, band string, gram string").repartition(3)


def _texts(df):
    return {r.doc_id: r.text for r in df.collect()}


@pytest.mark.parametrize("shard_bytes", [2_000_000, 700])
def test_repeated_strings_are_removed(docs, shard_bytes):
    texts = {i: (t or "").encode() for i, t in _texts(docs).items()}
    seen = Counter(t[k:k + 200] for t in texts.values() for k in range(len(t) - 199))
    for row in repeats.remove_repeats(docs, shard_bytes).collect():
        text = texts[row.doc_id]
        gone = np.zeros(len(text) + 1, bool)
        for k in range(len(text) - 199):
            if seen[text[k:k + 200]] > 1:
                gone[k:k + 200] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        assert (row.n_bytes, row.n_removed) == (len(text), gone.sum())
        assert row.n_spans == (np.diff(gone.astype(int), prepend=0) == 1).sum()
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest() and bytes(row.kept) == kept


def _components(docs):
    sets = {}
    for i, t in _texts(docs).items():
        w = _words(t)
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets.items():
            for b, y in sets.items():
                if label[b] < label[a] and x and y and 100 * len(x & y) >= 80 * len(x | y):
                    label[a], changed = label[b], True
    return {i: (len(s), label[i]) for i, s in sets.items()}


def test_similar_documents_share_a_component(docs, monkeypatch):
    expected = _components(docs)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.linked_documents(docs).collect()} == expected
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", 500)  # groups are compared in blocks
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.linked_documents(docs).collect()} == expected


def test_one_of_each_group_stays(docs):
    expected = {i for i, (_, component) in _components(docs).items() if i == component}
    kept = jaccard.keep_one_of_each(docs.unionByName(docs.where("doc_id < 5")))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(expected)
    assert kept.columns == docs.columns


def test_word_counts_and_scores(docs):
    rows = {r.doc_id: r for r in language_model.score_documents(docs, "doc_id % 4 <> 0").collect()}
    texts = {i: [*_words(t), None] for i, t in _texts(docs).items()}
    counts = Counter(w for i, t in texts.items() if i % 4 for w in t)
    total = sum(counts.values())
    for i, t in texts.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in t)
        row = rows[i]
        assert (row.held_out, row.n_tokens, row.train_tokens) == (i % 4 == 0, len(t), total)
        assert row.n_known == sum(w in counts for w in t)
        assert row.base_score == pytest.approx(base) and row.score < 0


def test_held_out_copies_score_above_word_shares(spark):
    text = "the cat sat on the mat and the dog lay on the rug "
    df = spark.createDataFrame([(i, text * 3) for i in range(40)], "doc_id long, text string")
    rows = [r for r in language_model.score_documents(df).collect() if r.held_out]
    assert rows and all(r.score > r.base_score for r in rows)


def test_leaks_are_found_and_near_misses_are_not(spark):
    item = "Which river runs through the old town of Lindau? The small green river Aach runs there."
    items = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (4, "x " * 30)], "item_id long, text string")
    filler = " ".join(f"w{i}" for i in range(300))
    df = spark.createDataFrame([
        (1, f"{filler} {item} {filler}"), (2, filler), (3, None), (4, ""), (5, item.upper()),
        (6, "Which river runs through the old town of Lindau? " + filler)], "doc_id long, text string")
    found = decontaminate.find_leaks(df, items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 1), (5, 1)]
    assert decontaminate.find_leaks(df, items.limit(0)).count() == 0


def test_item_search_equals_full_scoring():
    rng = random.Random(3)
    texts = [(i, " ".join(f"t{int(rng.paretovariate(0.7))}" for _ in range(rng.randrange(5, 40)))) for i in range(300)]
    index = decontaminate.BenchmarkIndex(texts)
    weights = np.zeros((len(index.terms), len(index.ids)))
    for term, (items, values, _) in enumerate(index.lists):
        weights[term, items] = values
    for _ in range(100):
        chosen = sorted(rng.sample(range(len(index.terms)), min(len(index.terms), rng.randrange(1, 150))))
        limit = rng.choice([0.2, 0.4, 0.6])
        expected = set(np.flatnonzero(weights[chosen].sum(axis=0) >= limit).tolist())
        assert {i for i, _ in index.search(chosen, limit)} == expected


def test_quality_measures(docs):
    texts = _texts(docs)
    for row in quality.judge_documents(docs).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(GAPS, text)
        lines = [x for x in text.split("\n") if re.search(GAPS, x)]
        places = {}
        for k in range(len(words) - 7):
            places.setdefault(tuple(words[k:k + 8]), []).append(k)
        repeated = {x for p in places.values() if len(p) > 1 for k in p for x in range(k, k + 8)}
        assert (row.n_words, row.word_chars, row.n_symbols) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (row.kept and row.base_failed)


def test_stop_words_are_needed_only_where_listed(spark):
    russian = ("Утром мы пошли на рынок, чтобы купить свежий хлеб и молоко для всей семьи. "
               "Потом дети долго играли во дворе, а дедушка читал им старые сказки у окна.")
    bare = "Fresh bread, cold milk, ripe plums, green pears, white cheese, brown eggs, sweet cream, dark honey, salt, pepper, thyme, sage."
    df = spark.createDataFrame([(1, russian, "ru"), (2, bare, "en"), (3, bare, "en-GB"), (4, bare, None)],
                               "doc_id long, text string, lang string")
    assert {r.doc_id: r.kept for r in quality.judge_documents(df).collect()} == {1: True, 2: False, 3: False, 4: False}
    assert not any(r.kept for r in quality.judge_documents(df.drop("lang").where("doc_id > 1")).collect())


def test_token_ids_round_trip(docs):
    ranks = tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    codec, texts = tokens.encoding(ranks), _texts(docs)
    for row in tokens.encode_documents(docs, ranks).collect():
        text = texts[row.doc_id] or ""
        assert list(row.token_ids) == codec.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
    long = "don't  stop \n\n now  \x1c x' s <|endoftext|> 123 " * 300
    assert "".join(tokens.text_parts(long, 50)) == long
    assert [i for p in tokens.text_parts(long, 50) for i in codec.encode_ordinary(p)] == codec.encode_ordinary(long)


def test_fixed_personal_data_patterns():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, text):
        digits = re.sub("[^0-9]", "", text)
        return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in text.split(".")),
                "card": 16 <= len(digits) <= 19 and personal_data.luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]

    rng = random.Random(5)
    for _ in range(5000):
        text = "".join(rng.choices("0123456789012345678900..--  ++()@ab%_\n", k=rng.randrange(60)))
        expected = [(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text) if valid(k, m[0])]
        assert personal_data.fixed_spans(text) == expected


def test_learned_personal_data_is_masked(spark):
    # Made-up keys and an invalid card number.
    rows = [(i, f'set token = "{hashlib.sha1(str(i).encode()).hexdigest()}" and go on with words') for i in range(30)]
    rows += [(100, None), (101, ""), (102, "no. 1234567812345678 of the list"), (103, "write to ann@example.com or +1 (200) 555-0100")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(df).collect()}
    assert all(found[i].redacted == 'set token = "[secret]" and go on with words' for i in range(30))
    assert found[100].redacted is None and found[101].redacted == "" and found[102].redacted == rows[32][1]
    assert found[103].redacted == "write to [email] or [phone]"


def test_names_addresses_and_places_are_masked(spark):
    # Made-up people and addresses.
    rows = [
        (1, "Yesterday Anna Kowalski wrote to Dr. Brown about it.", "Yesterday [name] wrote to [name] about it."),
        (2, "Send it to 12 Old Mill Road or Lindenstraße 5, 10115 Berlin today.", "Send it to [address] or [address] today."),
        (3, "He lives in New York, and she was born in Paris.", "He lives in [place], and she was born in [place]."),
        (4, "The fair in Berlin begins at Victoria Station.", "The fair in Berlin begins at Victoria Station."),
        (5, "Mark the date. Rose petals fell in May.", "Mark the date. Rose petals fell in May.")]
    df = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    for copies in (1, 30):
        many = df.crossJoin(spark.range(copies).select("id")) if copies > 1 else df
        found = {(r.doc_id, r.redacted) for r in personal_data.find_personal_data(many).collect()}
        assert found == {(i, masked) for i, _, masked in rows}


def test_url_rules_and_listed_hosts(spark):
    rules = (("allow", "com/"), ("block", "shop.com/en/"), ("allow", "www.shop.com/en/"), ("block", "net/es/"))
    pages = spark.createDataFrame([
        (1, "https://WWW.Shop.com/en/a?x=1"), (2, "http://shop.com/en/"), (3, "http://a.shop.com/en"), (4, "http://x.net/es/1"),
        (5, "http://x.net/EN/1"), (6, "http://best-casino.org#top"), (7, None), (8, "no url"), (9, "http://netz/es/")],
        "page_id long, url string")
    listed = url_filter.hosts_with_words(pages, ["casino"])
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.filter_urls(pages, rules, listed).collect()}
    assert found == {
        1: ("www.shop.com", "/en/a", "www.shop.com/en/", "allow"), 2: ("shop.com", "/en/", "shop.com/en/", "block"),
        3: ("a.shop.com", "/en", "com/", "allow"), 4: ("x.net", "/es/1", "net/es/", "block"), 5: ("x.net", "/EN/1", None, "allow"),
        6: ("best-casino.org", "", None, "block"), 7: ("", "", None, "allow"), 8: ("", "", None, "allow"),
        9: ("netz", "/es/", None, "allow")}


def test_cascade_is_exact_over_its_keys(spark):
    universe = spark.range(5000).selectExpr("concat('k', id) AS key")
    cascade = url_filter.build_cascade(universe.where("key LIKE '%7'"), universe)
    assert [f"k{i}" in cascade for i in range(5000)] == [i % 10 == 7 for i in range(5000)]


def test_main_text_of_unseen_layouts(spark):
    story = [f"Part {i} of the story goes on with some more words, and then it ends." for i in range(8)]
    sample = [(i, "u", "<nav><ul><li><a href=x>Home</a></li></ul></nav><article><h1>Title here</h1>"
               + "".join(f"<p>{s} {i}</p>" for s in story) + "</article><footer>All rights kept</footer>") for i in range(60)]
    page = ("<div id='menu'><ul><li><a href=a>News</a><li><a href=b>Shop</a></ul></div><div class=post><p>"
            + "<p>".join(story) + " A &amp; B</div><div class='comments'><div class=comment><p>Nice one, thanks</div></div>"
            "<script>if (a < b) { x('</p>') }</script><div class=footer>Imprint</div>")
    rows = [*sample, (100, "u", page), (101, "u", None), (102, None, ""), (103, "u", "<p")]
    found = {r.page_id: r for r in html_text.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[100].text == "\n\n".join(story) + " A & B"
    assert found[3].text.startswith("Title here\n\nPart 0") and "rights" not in found[3].text
    assert all(found[i].text == "" and found[i].n_chars == 0 for i in (101, 102, 103))


def test_side_text_below_many_class_names_is_left_out(spark):
    story = [f"Part {i} of the story goes on with some more words, and then it ends." for i in range(8)]
    note = "The people behind this site write about towns and rivers, and they answer letters."
    deep = "<div class='max-w-7xl mx-auto px-4 py-12 flex'><div class='grid gap-8 text-sm'>"

    def page(i):
        return (f"<nav>{deep}<p>Home and more</p></div></div></nav><article>{deep}" + "".join(f"<p>{s} {i}</p>" for s in story)
                + f"</div></div></article><footer>{deep}<p>{note}</p><p>{note}</p></div></div></footer>")

    rows = [(i, "u", page(i)) for i in range(60)]
    found = html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert all(r.text == "\n\n".join(f"{s} {r.page_id}" for s in story) for r in found)
    paths = [("footer", *"div max w 7xl mx auto px 4 py 12 flex p".split()), tuple("div max w 7xl mx auto px 4 py 12 flex p".split())]
    one, other = (html_text.vector(html_text.Block(note, html_text.path_places(path), 0.0), 0, 1) for path in paths)
    assert (one != other).any()


def test_blocks_keep_inline_text_together():
    page = "<p>One <b>two</b><br>three&nbsp;&lt;x&gt;<!-- no --> four</p><style>p{}</style>five"
    assert [b.text for b in blocks(page)] == ["One two three <x> four", "five"]


def test_licences_and_inheritance(spark):
    files = spark.createDataFrame([
        ("a/LICENSE", "Released under the MIT License."), ("a/b/x.py", "code"), ("a/b/c/LICENSE.txt", "Licensed under the Apache License, Version 2.0."),
        ("a/b/c/d/y.py", "more code"), ("a/z.py", "# SPDX-License-Identifier: GPL-3.0"), ("q/w.py", "nothing"), ("q/n.py", None),
        (None, "text")], "path string, text string")
    found = {r.path: (r.license, r.inherited_from) for r in licenses.scan_licenses(files).collect()}
    assert found["a/b/x.py"] == ("MIT", "a") and found["a/b/c/d/y.py"] == ("Apache-2.0", "a/b/c")
    assert found["a/LICENSE"] == ("MIT", None) and found["q/w.py"] == found["q/n.py"] == found[None] == (None, None)


def test_licence_texts_and_headers_are_recognised(spark):
    header = """#!/usr/bin/env python
# Counts the words of subtitles.
# Copyright (C) 2019 Some Person <person@example.com>
#
# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version {} of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU General Public License for more details.
""" + "\n".join(f"count_{i} = read(lines[{i}]) + offset" for i in range(200))
    texts = dict(licenses.license_texts())
    full = {name: "Copyright (c) 2020 Some Person\n\n" + texts[name] for name in ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause")}
    files = [("gpl/two.py", header.format(2)), ("gpl/three.py", header.format(3)), ("gpl/talk.txt", "We talked about the license.")]
    files += [row for name, text in full.items() for row in ((f"{name}/LICENSE", text), (f"{name}/src/x.py", "code"))]
    found = {r.path: r.license for r in licenses.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert (found["gpl/two.py"], found["gpl/three.py"], found["gpl/talk.txt"]) == ("GPL-2.0", "GPL-3.0", None)
    assert all(found[f"{name}/LICENSE"] == found[f"{name}/src/x.py"] == name for name in full)


def test_unknown_licence_file_stops_inheritance(spark):
    files = spark.createDataFrame([
        ("a/LICENSE", "Released under the MIT License."), ("a/own/LICENSE.txt", "Ask the office before you use these files."),
        ("a/own/x/y.py", "code"), ("a/tool/license_check.py", "code"), ("a/tool/z.py", "code")], "path string, text string")
    found = {r.path: (r.license, r.inherited_from) for r in licenses.scan_licenses(files).collect()}
    assert found["a/own/x/y.py"] == found["a/own/LICENSE.txt"] == (None, None)
    assert found["a/tool/z.py"] == ("MIT", "a")


def test_empty_tables(spark, docs):
    none, pages = docs.limit(0), spark.createDataFrame([], "page_id long, url string, html string")
    ranks = tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    for result in (repeats.remove_repeats(none), jaccard.linked_documents(none), jaccard.keep_one_of_each(none),
                   language_model.score_documents(none), quality.judge_documents(none), tokens.encode_documents(none, ranks),
                   personal_data.find_personal_data(none), html_text.main_text(pages),
                   url_filter.filter_urls(pages, (), url_filter.hosts_with_words(pages, ["x"])),
                   licenses.scan_licenses(none.selectExpr("band AS path", "text"))):
        assert result.count() == 0
