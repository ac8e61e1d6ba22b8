"""The suffix tree of words against one built word by word in plain Python."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from lectern.llm import language_model as lm


def _texts():
    rng = random.Random(4)
    phrases = ["the cat sat on the mat", "the dog sat on the rug", "a bird sang in the old tree", "on the way home"]
    return [" ".join(rng.choice(phrases) if rng.random() < 0.7 else f"w{rng.randrange(40)}" for _ in range(rng.randrange(12)))
            for _ in range(120)]


def _brute_force(texts, learned):
    """The score of each text by the definition of the tree, in dictionaries."""
    grams = [[(*["<end>"] * lm.DEPTH, *t.split(), "<end>")[i:i + lm.DEPTH + 1] for i in range(len(t.split()) + 1)]
             for t in texts]
    training = [g for text, use in zip(grams, learned) if use for g in text]
    words = Counter(g[-1] for g in training)
    scale = len(training) + 0.1 * (len(words) + 1)
    after = defaultdict(Counter)
    for g in training:
        for depth in range(1, lm.DEPTH + 1):
            after[g[-1 - depth:-1]][g[-1]] += 1

    states = set()

    def chance(g, depth, without=0):
        if not depth:
            return (words[g[-1]] + 0.1) / scale
        context = g[-1 - depth:-1]
        shorter = chance(g, depth - 1, without)
        if context not in states:
            return shorter
        return smoothed(after[context], g[-1], shorter, without)

    def smoothed(counts, word, shorter, without):
        different = len(counts) - (without and counts[word] == 1)
        return (counts[word] - without + different * shorter) / (counts.total() - without + different)

    for depth in range(1, lm.DEPTH + 1):
        gains = Counter()
        for g in training:
            counts = after[g[-1 - depth:-1]]
            if counts.total() > 1:
                shorter = chance(g, depth - 1, 1)
                gains[g[-1 - depth:-1]] += math.log(smoothed(counts, g[-1], shorter, 1) / shorter)
        states |= {c for c, gain in gains.items() if gain >= lm.MIN_DIVERGENCE}
    assert {len(s) for s in states} == set(range(1, lm.DEPTH + 1))
    return [sum(math.log10(chance(g, lm.DEPTH)) for g in text) for text in grams]


def test_scores_equal_those_of_a_tree_in_dictionaries(spark, monkeypatch):
    texts = _texts()
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    expected = _brute_force(texts, [i % 5 > 0 for i in range(len(texts))])
    for tokens in (lm.GROUP_TOKENS, 100):  # in one group and in many
        monkeypatch.setattr(lm, "GROUP_TOKENS", tokens)
        found = {r.doc_id: r.score for r in lm.score_documents(df, "doc_id % 5 > 0").collect()}
        assert [found[i] for i in range(len(texts))] == pytest.approx(expected, rel=1e-5)


def test_probabilities_after_any_context_add_up_to_one():
    rng = np.random.default_rng(1)
    words = np.minimum(rng.geometric(0.2, 3000), 20).astype(np.uint64)
    words[1::2] = words[::2] % 5 + 1
    grams = lm.token_contexts(words, np.array([0, len(words)]))
    known, counts = np.unique(words, return_counts=True)
    shares = lm.Shares(len(words), len(known), known, counts, np.empty(0, np.uint64), np.empty(0, np.int64))
    # After each of some contexts, ask for every word and for an unknown one.
    symbols = np.append(known, np.uint64(99))
    asked = np.repeat(grams[:, 100:140], len(symbols), axis=1)
    asked[0] = np.tile(symbols, 40)
    grams = np.concatenate([grams, asked], axis=1)
    training = np.arange(grams.shape[1]) < len(words)
    extra, factor, _ = lm.answer_tokens(grams, grams[1], training, shares)
    chance = extra + factor * shares.share(lm._look_up(known, counts, grams[0]))
    assert (factor[~training] < 1).any()
    assert chance[~training].reshape(40, -1).sum(axis=1) == pytest.approx(np.ones(40))


def test_more_text_gives_more_states(spark):
    def gain(copies):
        texts = [f"{a}x{i} {a}y{i} {a}z{i}" for i in range(copies) for a in "pq"] * 4
        df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        return [r.score - r.base_score for r in lm.score_documents(df, "true").collect()]

    # Every phrase is learned, however small its share.
    assert min(gain(20)) > 3 and min(gain(2000)) > min(gain(20))


def test_frequent_branches_are_split(spark, monkeypatch):
    texts = ["so it goes on and on " * 30 + f"w{i}" for i in range(60)] + ["", None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    whole = {r.doc_id: r for r in lm.score_documents(df).collect()}
    monkeypatch.setattr(lm, "BRANCH_TOKENS", 500)
    monkeypatch.setattr(lm, "GROUP_TOKENS", 2000)
    split = {r.doc_id: r for r in lm.score_documents(df).collect()}
    assert len(split) == len(texts)
    for i, row in split.items():
        assert row[:5] == whole[i][:5] and row.base_score == pytest.approx(whole[i].base_score)
        assert row.score == pytest.approx(whole[i].score, rel=0.2)

    words = np.full(4000, 7, np.uint64)
    shares = lm.Shares(4000, 1, words[:1], np.array([4000]), np.empty(0, np.uint64), np.empty(0, np.int64), 500)
    grams = np.stack([words, words, np.arange(4000, dtype=np.uint64), words])
    parts = np.unique(lm.branches(grams, shares), return_counts=True)[1]
    assert len(parts) == 8 and parts.max() < 700


def test_rare_words_are_counted_where_they_precede_others(spark, monkeypatch):
    df = spark.createDataFrame([*enumerate(_texts()), (500, None), (501, "new words")], "doc_id long, text string")
    shared = {r.doc_id: r for r in lm.score_documents(df).collect()}
    monkeypatch.setattr(lm, "COMMON_SHARE", 0.03)  # most words are off the shared table
    for row in lm.score_documents(df).collect():
        assert row[:5] == shared[row.doc_id][:5] and row.base_score == pytest.approx(shared[row.doc_id].base_score)


def test_scores_do_not_depend_on_how_tokens_are_dealt(spark, monkeypatch):
    texts = [*_texts(), *["the cat sat on the mat"] * 300, None]
    df = spark.createDataFrame([(i if i % 7 else None, t) for i, t in enumerate(texts)], "doc_id long, text string")
    df = df.repartition(3)

    def scores():
        return sorted((r.doc_id or -1, r.n_tokens, r.score) for r in lm.score_documents(df, "length(text) % 5 > 0").collect())

    whole = scores()
    monkeypatch.setattr(lm, "GROUP_TOKENS", 100)
    monkeypatch.setattr(lm, "FREQUENT_SHARE", 0)
    # Frequent words and pairs are spread over several groups; most words are off the shared table.
    for tokens, share in (50, lm.COMMON_SHARE), (50, 0.03), (lm.BRANCH_TOKENS, 0.03):
        monkeypatch.setattr(lm, "BRANCH_TOKENS", tokens)
        monkeypatch.setattr(lm, "COMMON_SHARE", share)
        assert [s for *_, s in scores()] == pytest.approx([s for *_, s in whole], rel=1e-5)
