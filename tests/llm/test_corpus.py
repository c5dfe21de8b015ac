"""Corpus operators against brute force on small rows, odd ones included. All texts,
credentials among them, are made up for the tests."""

import hashlib
import math
import os
import random
import re
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cohortlens.llm import (contamination, exact_dedup, licenses, line_dedup, near_dedup, quality, secrets, sharding,
                            tokens, url_filter)
from cohortlens.llm.components import connected_components
from cohortlens.llm.radix_trie import RadixTrie
from cohortlens.llm.shingles import Powers
from tests.conftest import data_root

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, digest string, words string"
BASE = "the quick brown fox jumps over the lazy dog while seven wizards box with quiet ghosts and drink old tea"
TEXTS = [
    None, "", " ", "\n\t", "one", BASE, BASE, BASE.replace(" ", "\n"), BASE.upper(), BASE + " again", BASE.replace("tea", "milk"),
    "naïve café  日本語 text 🎉 it's 12　end \x1c.", "a <|endoftext|> b", "x" * 5000, ("word " * 3000) + BASE,
    "Licensed under CC BY-NC 4.0. Released under the MIT license", "Éa " + BASE + " éa",
    "AKIA" + "Q7" * 8 + " token = 'abc' password: hunter2222 deadbeefdeadbeefdeadbeef",
    "id AKIA1234567 key q8Zr5TnX2mLw9KpV4sBd7 at https://vault.example.org/x",
    "look at https://vault.example.org/x and q8Zr5TnX2mLw9KpV4sBd7",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, t, None, "s", None, "k", "d", "w") for n, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("doc_id < 0")


def by_id(frame):
    return {r.doc_id: r for r in frame.collect()}


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_radix_trie_keeps_owners():
    draw = random.Random(3)
    strings = sorted("".join(draw.choices("ab", k=draw.randint(0, 6))).encode() for _ in range(500))
    trie, found = RadixTrie(), []
    for n, text in enumerate(strings):
        trie.insert(text, (n,))
        if n % 50 == 0:
            found += trie.drain(after=text)
    found += trie.drain()
    assert sorted(found) == sorted((t, (strings.index(t),), strings.count(t)) for t in set(strings))


def test_exact_duplicates(docs, nothing):
    groups = defaultdict(list)
    for n, text in enumerate(TEXTS):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), n))
    found = by_id(exact_dedup.exact_duplicates(docs))
    assert len(found) == len(TEXTS)
    for content, group in groups.items():
        for _, n in group:
            row = found[n]
            assert (row.keep_id, row.group_size, row.kept) == (min(group)[1], len(group), n == min(group)[1])
            assert row.text_sha256 == hashlib.sha256(content.encode()).hexdigest()
    assert exact_dedup.drop_exact_duplicates(docs).columns == docs.columns
    assert exact_dedup.exact_duplicates(nothing).count() == 0


def test_repeated_rows_and_keys_leave_one_row_a_text(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (1, "a b\tcd"), (2, "x y"), (3, "x y"), (3, "z q"), (None, "x  y"), (None, None), (None, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    kept = sorted(((r.doc_id, (r.text or "").translate({32: None, 9: None})) for r in exact_dedup.drop_exact_duplicates(table).collect()), key=repr)
    assert kept[:2] == [(1, "abcd"), (3, "zq")] and [text for _, text in kept[2:]] == ["", "xy"]
    kept = near_dedup.drop_near_duplicates(table.where("doc_id is not null and text not like '%\t%'")).collect()
    assert sorted(map(tuple, kept)) == [(1, "a b c d"), (2, "x y")]  # one text of document 3 is a copy


def test_components(spark):
    edges = [(n, n + 1) for n in range(1, 40)] + [(60, 50), (50, 70), (80, 80)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {n: 1 for n in range(1, 41)} | {50: 50, 60: 50, 70: 50}


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates(docs, nothing, words):
    sets = []
    for text in TEXTS:
        each = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        size = min(words, len(each))
        sets.append({tuple(each[k : k + size]) for k in range(len(each) - size + 1)} if each else set())
    component = list(range(len(TEXTS)))
    for _ in TEXTS:
        for a, one in enumerate(sets):
            for b, other in enumerate(sets):
                if one and other and 100 * len(one & other) >= 80 * len(one | other):
                    component[a] = component[b] = min(component[a], component[b])
    found = by_id(near_dedup.near_duplicates(docs, words=words))
    assert [(found[n].n_shingles, found[n].component_id, found[n].kept) for n in range(len(TEXTS))] == [
        (len(sets[n]), component[n], component[n] == n) for n in range(len(TEXTS))]
    assert near_dedup.near_duplicates(nothing).count() == 0


def test_large_group_of_near_copies_is_one_component(spark):
    draw = random.Random(5)
    base = [f"w{n}" for n in range(120)]
    rows = [(n, " ".join(f"x{n}" if k == n % 120 else w for k, w in enumerate(base))) for n in range(400)]
    rows += [(1000 + n, " ".join(draw.choices(base, k=100))) for n in range(100)]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=2).collect()
    assert all(r.component_id == (0 if r.doc_id < 1000 else r.doc_id) for r in found)


def links_in_one_bucket(spark, sets, bands):
    """Components found, and those of brute force, for sets that all share their first band."""
    rows = [(n, len(s), bytes(8) + b"".join(hashlib.sha256(b"%d %d" % (n, band)).digest()[:8] for band in range(1, bands)))
            for n, s in enumerate(sets)]
    sketches = spark.createDataFrame(rows, "node long, n_shingles long, registers binary")
    packed = spark.createDataFrame([(n, np.array(sorted(s), np.uint64).tobytes()) for n, s in enumerate(sets)],
                                   "node long, shingles binary")
    links = near_dedup.similar_pairs(sketches, lambda wanted: packed.join(wanted, "node", "left_semi"), bands, 80)
    found = {r.node: r.component for r in connected_components(links).collect()}
    component = list(range(len(sets)))
    for a, one in enumerate(sets):
        for b in range(a):
            if 100 * len(one & sets[b]) >= 80 * len(one | sets[b]):
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = [new if c == old else c for c in component]
    return [found.get(n, n) for n in range(len(sets))], component


def with_template(draw, template, kept, own):
    return {*draw.sample(template, kept), *(draw.getrandbits(64) for _ in range(own))}


def test_similar_pairs_outside_the_main_group_of_a_bucket(spark):
    draw = random.Random(7)
    template = [draw.getrandbits(64) for _ in range(100)]
    sets = [with_template(draw, template, 98, 2) for _ in range(150)]
    for _ in range(40):
        other = with_template(draw, template, 70, 30)
        sets += [other, {*draw.sample(sorted(other), 90), *(draw.getrandbits(64) for _ in range(10))}]
    found, component = links_in_one_bucket(spark, sets, 1)
    assert found == component and len(set(component)) == 41


def test_similar_pairs_with_one_common_band_and_no_main_group(spark):
    draw = random.Random(8)
    template = [draw.getrandbits(64) for _ in range(100)]
    sets = [with_template(draw, template, 85, 15) for _ in range(60)]
    sets += [{*draw.sample(sorted(s), 91), *(draw.getrandbits(64) for _ in range(9))} for s in sets]
    found, component = links_in_one_bucket(spark, sets, 2)
    assert found == component and len(set(component)) == 60


def _packed_sets(spark, sets):
    return spark.createDataFrame([(n, np.array(sorted(s), np.uint64).tobytes()) for n, s in enumerate(sets)],
                                 "node long, shingles binary").checkpoint()


def test_texts_of_one_template_do_not_all_meet(spark):
    draw = random.Random(11)
    template = [draw.getrandbits(64) for _ in range(85)]
    own = lambda count: [draw.getrandbits(64) for _ in range(count)]
    sets = [{*template, *own(15)} for _ in range(300)]
    sets += [{*sorted(sets[n])[:95], *own(5)} for n in range(5)]
    met = near_dedup._meeting(near_dedup._rarest(_packed_sets(spark, sets), 80), 80).select("node_a", "node_b").distinct()
    assert met.count() < 3 * len(sets)


def test_rarest_shingles_find_all_similar_sets(spark):
    draw = random.Random(12)
    common = [draw.getrandbits(64) for _ in range(60)]
    sets = [{*draw.sample(common, draw.randint(35, 60)), *(draw.getrandbits(64) for _ in range(draw.randint(0, 9)))}
            for _ in range(150)] + [{1}, {1, 2}, {2}]
    alone = spark.range(len(sets)).select(F.col("id").alias("node"), F.col("id").alias("component"))
    found = {tuple(r) for r in near_dedup._sharing_rare(_packed_sets(spark, sets), alone, 80).collect()}
    similar = {(a, b) for b in range(len(sets)) for a in range(b)
               if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    assert len(similar) > 100 and similar <= found


def test_pairs_at_the_threshold_pass_the_estimate(spark):
    agree = np.arange(81)
    registers = [np.where(np.arange(80) < n, 7, 9).astype("<u2").tobytes() for n in agree]
    sizes = pd.Series([10_000] * 81)
    passes = near_dedup._promising(80).func(pd.Series(registers), pd.Series([registers[-1]] * 81), sizes, sizes)
    chance = [math.comb(80, n) * 0.8**n * 0.2 ** (80 - n) for n in agree]
    assert sum(c for c, kept in zip(chance, passes) if not kept) < 1e-4
    assert not passes[40]


def test_secrets(docs, nothing):
    found = {r.doc_id: [(s.kind, TEXTS[r.doc_id][s.start : s.end]) for s in r.spans] for r in secrets.find_secrets(docs).collect()}
    assert found[17] == [("access", "AKIA" + "Q7" * 8), ("assign", "password: hunter2222"), ("hex", "deadbeef" * 3)]
    assert found[18] == [("identifier", "AKIA1234567"), ("secret", "q8Zr5TnX2mLw9KpV4sBd7"), ("endpoint", "https://vault.example.org/x")]
    assert not any(spans for n, spans in found.items() if n not in (17, 18))  # parts that stand alone are no finding
    assert secrets.find_secrets(nothing).count() == 0


@pytest.mark.parametrize("name", ["client_id=", "CLIENT_ID=", '"clientId": "'])
def test_client_identifiers_in_either_case(name):
    text = name + 'shop-7731" q8Zr5TnX2mLw9KpV4sBd7'  # made up for the test
    assert [kind for kind, *_ in secrets.scan(text, 200)] == ["identifier", "secret"]


def test_tokens_round_trip(docs):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY)
    tokenizer = Tokenizer.from_file(path)
    for row in tokens.decode_ids(tokens.encode_texts(docs, path), path).collect():
        text = TEXTS[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert row.decoded == text


def test_benchmark_hits(spark, docs, nothing):
    items = [(1, BASE), (2, "seven wizards box"), (3, None), (4, "!"), (5, BASE.upper() + " Z"), (6, "éa the quick brown fox")]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = by_id(contamination.benchmark_hits(docs, table))
    for n, text in enumerate(TEXTS):
        words, hit, which = split(text), set(), set()
        for item, passage in items:
            passage = split(passage)
            size = min(10, len(passage))
            windows = {tuple(passage[k : k + size]) for k in range(len(passage) - size + 1)} if size else set()
            for k in range(len(words) - size + 1):
                if tuple(words[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    which.add(str(item))
        assert (found[n].n_words, found[n].n_hit, found[n]["items"]) == (len(words), len(hit), sorted(which)), text
    assert contamination.benchmark_hits(nothing, table).count() == 0
    assert contamination.drop_contaminated(docs, table.where("item_id < 0")).count() == len(TEXTS)


def test_licenses(docs, nothing):
    found = by_id(licenses.find_licenses(docs))
    assert [(p["at"], p.label) for p in found[15].places] == [(2, "cc-by"), (10, "mit")]
    assert {(c.label, c.share, c.start) for c in found[15].copies} == {("cc-by-nc", 1.0, 0), ("mit", 1.0, 7)}
    assert all(found[n].n_words == len(split(t)) and (n == 15 or not found[n].copies) for n, t in enumerate(TEXTS))
    assert licenses.find_licenses(nothing).count() == 0


@pytest.mark.parametrize("text, labels", [
    ("It was released under the bridge. Under the MIT umbrella we stood.", set()),
    ("You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the"
     " Free Software Foundation; either version 3", {"lgpl"}),
    ("Here you can redistribute it and or modify it under the terms of the GNU General Public License as published by the"
     " Free Software Foundation", {"gpl"}),
    ('The software is provided "as is", without any warranty of any kind, express or implied, including but not limited to the'
     " warranties of merchantability, fitness for a particular purpose and noninfringement.", {"mit"}),
    ("Public License General GNU the of terms the under it modify or and it redistribute can you", set()),
])
def test_license_notices_word_by_word(spark, text, labels):
    found = licenses.find_licenses(spark.createDataFrame([(1, f"Some words before. {text} And after.")], "doc_id long, text string"))
    assert {c.label for c in found.first().copies} == labels


def test_quality_on_held_out_documents(spark):
    root = f"{data_root()}/sf0.01"
    labels = spark.read.parquet(f"{root}/labels.parquet")
    rows = quality.document_quality(spark, root).join(labels, "doc_id").where("held_out and quality is not null").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95
    assert min(r.score for r in rows if r.quality == 1) >= quality.KEEP_SCORE


def test_quality_without_labels_keeps_all(docs, nothing):
    assert quality.keep_good(docs, nothing.withColumn("quality", F.lit(1))).count() == len(TEXTS)


def test_shards(docs, nothing):
    rows = sharding.shard(docs.union(docs), shards=4).collect()
    assert len(rows) == 2 * len(TEXTS)
    slots, places = defaultdict(list), defaultdict(set)
    for row in rows:
        slots[row.shard].append(row.slot)
        places[TEXTS[row.doc_id] or ""].add(row.shard)
        assert row["size"] == len((TEXTS[row.doc_id] or "").encode()) + 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(p) == 1 for p in places.values())
    assert sharding.shard(nothing).count() == 0


def test_url_rules_and_aliases(spark):
    canonical = '<html><LINK rel="canonical" href="https://blocked.org/a"></html>'
    pages = [(1, "http://www.blocked.org/a/?utm_source=x", None), (2, "https://other.io/b", canonical), (3, None, None),
             (4, "no address", ""), (5, "ftp://Free.blocked.ORG/a#t", ""), (6, "https://blocked.org/a", None), (7, "https://x.net", None)]
    rules = [("block", "blocked.org", "/a"), ("allow", "free.blocked.org", "/"), ("block", "net", "/")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_pages(table, rules).collect()}
    assert found == {
        1: ("www.blocked.org", "/a/", "blocked.org/a", "block"), 2: ("other.io", "/b", None, "block"), 3: ("", "", None, "allow"),
        4: ("", "", None, "allow"), 5: ("free.blocked.org", "/a", "free.blocked.org/", "allow"),
        6: ("blocked.org", "/a", "blocked.org/a", "block"), 7: ("x.net", "", None, "allow")}


def test_relative_and_quoted_aliases(spark):
    link, refresh = '<link rel="canonical" href="%s">', """<meta http-equiv="refresh" content="0; url='%s'">"""
    targets = [link % "/en/page", link % "../en/./page", link % "//site.org/en/page", refresh % "https://site.org/en/page",
               refresh % "/en/page#top", link % "page", link % "mailto:en@site.org", link % "", link % "/go?to=https://site.org/en/page"]
    pages = [(0, "https://site.org/en/page", None)] + [(n, f"https://site.org/x{n}/{n}", t) for n, t in enumerate(targets, 1)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = url_filter.judge_pages(table, [("block", "site.org", "/en/")]).where("verdict = 'block'").collect()
    assert sorted(r.page_id for r in found) == [0, 1, 2, 3, 4, 5]


def test_edit_distance_and_repeated_lines(spark, nothing):
    draw = random.Random(1)
    lines = ["".join(draw.choices("abcd ", k=draw.randint(25, 45))) for _ in range(60)]
    for line in lines[:40]:
        at = draw.randrange(len(line))
        lines.append(line[:at] + draw.choice(["", "x", "xy"]) + line[at + draw.randint(0, 2):])
    lines += ["", " ", "short", "short", "shirt"]
    for size in range(8, 33):
        line = "".join(draw.choices("efgh", k=size))
        lines += [line, line[: size // 2] + "," + line[size // 2 :], line[1:-1] + "yz"]

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]

    component = list(range(len(lines)))
    for a, one in enumerate(lines):
        for b in range(a):
            other = lines[b]
            least = min(len(one), len(other))
            near = distance(one, other) <= (2 if least >= 30 else 1 if least >= 12 else 0)
            assert line_dedup.within(one, other, 2) == (distance(one, other) <= 2)
            if near and one.strip():
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = [new if c == old else c for c in component]
    half = len(lines) // 2
    table = spark.createDataFrame([(1, "\n".join(lines[:half])), (2, "\n".join(lines[half:])), (3, None)], "doc_id long, text string")
    found = {r.doc_id: (r.n_lines, r.repeated) for r in line_dedup.repeated_lines(table).collect()}
    repeated = [n for n, c in enumerate(component) if c != n]
    assert found == {1: (half, [n for n in repeated if n < half]), 3: (1, []),
                     2: (len(lines) - half, [n - half for n in repeated if n >= half])}
    assert line_dedup.repeated_lines(nothing).count() == 0


def test_lines_of_one_template(spark):
    """Made-up lines that share most of a sentence. Similar ones are found among hundreds that
    aren't, without comparing most of them."""
    draw = random.Random(31)
    letters = "abcdefghijklmnopqrstuvwxyz"
    words = [["".join(draw.choices(letters, k=draw.randint(2, 9))) for _ in range(14)] for _ in range(2)]
    lines = []
    for n in range(700):
        line = list(words[n % 2])
        for at in draw.sample(range(14), draw.choice([1, 1, 2])):
            line[at] += "".join(draw.choices(letters, k=draw.choice([1, 3, 4, 6])))
        lines.append(" ".join(line))
        if n % 10 == 0:  # a partner one or two edits away
            at = draw.randrange(len(lines[-1]) - 1)
            lines.append(lines[-1][:at] + draw.choice(["", "#", "##"]) + lines[-1][at + 1 :])
    lines = sorted(set(lines), key=lambda line: draw.random())
    parent = list(range(len(lines)))

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, one in enumerate(lines):
        for b in range(a):
            if line_dedup.within(one, lines[b], 2):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    expected = [n for n in range(len(lines)) if root(n) != n]
    assert 70 <= len(expected) < 600
    table = spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")
    assert line_dedup.repeated_lines(table).first().repeated == expected
    distinct = table.select(F.explode(F.split("text", "\n")).alias("text")).select(F.xxhash64("text").alias("line"), "text")
    assert line_dedup._candidates(line_dedup._meetings(distinct, 2), distinct, 2).count() < len(lines) ** 2 / 15


def test_segments_are_hashed_from_one_pass_over_a_batch(monkeypatch):
    class Lines:
        """Hands one batch to the function that Spark would call."""

        def select(self, *_):
            return self

        def mapInArrow(self, keys, _):
            return list(keys([pa.record_batch([pa.array([1, 2]), pa.array(["abcdefgh" * 5, "x" + "abcdefgh" * 5])], ["line", "text"])]))

    passes, sums = [], Powers.sums
    monkeypatch.setattr(Powers, "sums", lambda self, data: passes.append(len(data)) or sums(self, data))
    own, probes = (line_dedup._segment_keys(Lines(), 2, which)[0].to_pylist() for which in (False, True))
    assert passes == [81, 81]
    assert {r["key"] for r in own if r["line"] == 1} & {r["key"] for r in probes if r["line"] == 2}


def test_pipeline_keeps_columns_and_shrinks(spark, docs):
    root = f"{data_root()}/sf0.001"
    assert corpus_pipeline.run(spark, root).columns == ["doc_id", "ids", "decoded"]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, root).columns == docs.columns
    # Copies, a near copy and a benchmark passage, made up for the test, leave with their stages.
    left = docs.unionByName(docs.limit(5))
    for drop in (corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies):
        fewer = drop(spark, left, root).checkpoint()
        assert 0 < fewer.count() < left.count()
        left = fewer
    item = spark.read.parquet(f"{root}/benchmark.parquet").where("length(text) > 200").first().text
    leak = left.limit(1).withColumn("doc_id", F.lit(999)).withColumn("text", F.lit(f"So it says: {item}"))
    assert corpus_pipeline.drop_benchmark_passages(spark, left.unionByName(leak), root).count() == left.count()
