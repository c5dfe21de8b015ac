"""Lexical search against brute force, and languages of texts that were not learnt from.
All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from cohortlens.llm import language, lexical_search

DOCS = "doc_id long, text string, lang string, item_id long, rank string, score string, term string"
ITEMS = "item_id long, text string, doc_id string, times long"


def split(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def plain_search(docs, items, top):
    counts = [(key, Counter(split(text))) for key, text in docs]
    counts = [(key, terms) for key, terms in counts if terms]
    n, length = len(counts), sum(sum(t.values()) for _, t in counts)
    holders = Counter(term for _, terms in counts for term in terms)
    found = []
    for item, text in items:
        ranked = []
        for key, terms in counts:
            m = 100 - 25 + 25 * sum(terms.values()) * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1)))
                        * (10**9 * terms[t] // (1000 * terms[t] + 12 * m)) for t in split(text) if t in terms)
            if score > 0:
                ranked.append((-score, key))
        found += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def corpus():
    draw = random.Random(11)
    vocabulary = [f"{a}{b}" for a in ("ka", "Mo", "é", "ti", "zu") for b in ("", "ra", "9", "n", "LO", "ß", "x", "日本")]
    weights = [1 / (n + 1) for n in range(len(vocabulary))]
    texts = [" ".join(draw.choices(vocabulary, weights, k=draw.choice([1, 3, 30, 200]))) for _ in range(400)]
    texts += [None, "", " .,;", "KA ka\x00ka_ka", "word", texts[3], texts[3], "x " * 20_000 + "rare"]
    items = [(n, ", ".join(draw.choices(vocabulary + ["rare", "unseen"], k=draw.choice([1, 2, 8, 90])))) for n in range(30)]
    return [(n, text) for n, text in enumerate(texts)], items + [(30, None), (31, "unseen"), (32, "Rare rare word")]


@pytest.mark.parametrize("block_terms", [100_000, 60])
def test_search(spark, corpus, monkeypatch, block_terms):
    docs, items = corpus
    for name, value in (("GROUPED_DOCS", 90), ("TASK_DOCS", 150)):
        monkeypatch.setattr(lexical_search, name, value)
    table = spark.createDataFrame([(*row, None, 1, "r", "s", "t") for row in docs], DOCS).repartition(3)
    wanted = spark.createDataFrame([(*row, "d", 1) for row in items + items[:3]], ITEMS)
    for top in (1, 20):
        found = lexical_search.search(table, wanted, top=top, block_terms=block_terms)
        assert found.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, found.collect())) == plain_search(docs, items, top)


def test_search_of_nothing(spark, corpus):
    docs = spark.createDataFrame([(*row, None, 1, "r", "s", "t") for row in corpus[0]], DOCS)
    items = spark.createDataFrame([(*row, "d", 1) for row in corpus[1]], ITEMS)
    assert lexical_search.search(docs.where("doc_id < 0"), items).count() == 0
    assert lexical_search.search(docs, items.where("item_id < 0")).count() == 0


def test_languages(spark):
    draw = random.Random(12)
    spoken = {"aa": ["tion", "the", "ing", "er", "and"], "bb": ["é", "eau", "que", "les", "ion"], "cc": ["ung", "sch", "ß", "der", "ein"]}

    def text(name, words):
        return " ".join("".join(draw.choices(spoken[name], k=draw.randint(1, 4))) for _ in range(words))

    rows = [(n, text(name, draw.choice([3, 20, 300])), name, 1, "r", "s", "t") for n, name in enumerate(draw.choices(list(spoken), k=600))]
    learnt = spark.createDataFrame(rows[:400] + [(None, "the", None, 1, "", "", ""), (7, None, "aa", 1, "", "", "")], DOCS)
    model = language.train(learnt)
    assert model.languages == ["aa", "bb", "cc"] and 0.05 <= model.temperature <= 20
    assert (model.weights == 0).mean() > 0.9
    found = {row.doc_id: row for row in language.identify(spark.createDataFrame(rows[400:], DOCS), model).collect()}
    right = [found[key].lang_pred == name for key, _, name, *_ in rows[400:]]
    assert sum(right) >= 0.98 * len(right)
    assert abs(sum(row.score for row in found.values()) / len(found) - sum(right) / len(right)) < 0.05
    odd = [(1, None), (2, ""), (3, "12 !? \n"), (4, "ß"), (4, "the and " * 200_000), (None, "sch")]
    odd = language.identify(spark.createDataFrame([(*row, None, 1, "r", "s", "t") for row in odd], DOCS), model)
    assert sorted((row.doc_id or 0, row.lang_pred) for row in odd.collect()) == [
        (0, "cc"), (1, "und"), (2, "und"), (3, "und"), (4, "aa"), (4, "cc")]
    assert all(0 <= row.score <= 1 for row in odd.collect())
    assert language.identify(learnt.where("doc_id < 0"), model).count() == 0
    assert language.identify(learnt, language.train(learnt.where("doc_id < 0"))).where("lang_pred <> 'und'").count() == 0


def test_calibration_lowers_certainty_of_wrong_sums():
    import numpy as np
    sums = np.array([[8.0, 0.0]] * 10)
    assert language.calibrated(sums, np.array([0] * 9 + [1])) > 2
    assert language.calibrated(np.empty((0, 2)), np.array([], int)) == 1
