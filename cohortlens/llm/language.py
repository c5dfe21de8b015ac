"""Language of a text by sparse multinomial logistic regression.

Runs of one to three characters are hashed into a fixed number of places and weighted
by term frequency and rarity over all texts with a known language. One weight a place
and language follows the regularised leader under elastic-net penalties, which keeps
most of them at zero. A temperature, fitted on rows that the training did not see,
turns the sums into probabilities that can be trusted.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.rows import key_type, read, texts

BITS = 16
LONGEST = 3
#: Characters whose n-grams are counted at once, so that long texts need little memory.
BLOCK = 1 << 20
#: Rows learnt from per language, in expectation, and rows of one training shard.
SAMPLE_ROWS, SHARD_ROWS = 2_500, 5_000
PASSES = 4
UNDETERMINED = "und"
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)  # odd, with evenly mixed bits
#: ASCII characters as n-grams see them: all but letters are blanks.
SEEN = np.array([c if chr(c).isalpha() else 32 for c in range(128)], np.uint64)


class Model(NamedTuple):
    languages: list[str]
    rarity: np.ndarray  # one factor a place
    weights: np.ndarray  # places x languages; the last row is the bias
    temperature: float


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Places of a text's distinct n-grams and how often each occurs. Blanks stand at
    both ends, so the first and last letters of words are n-grams of their own."""
    text = f" {(text or '').lower()} "
    total = np.zeros(1 << BITS, np.int64)
    for at in range(0, len(text), BLOCK):
        data = np.frombuffer(text[at : at + BLOCK + LONGEST - 1].encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
        ascii_only = data < 128
        data[ascii_only] = SEEN[data[ascii_only]]
        runs = np.zeros(len(data), np.uint64)
        for size in range(1, LONGEST + 1):
            runs = (runs[: len(data) - size + 1] + data[size - 1 :] + np.uint64(size)) * MULTIPLIER
            total += np.bincount((runs[:BLOCK] >> np.uint64(64 - BITS)).astype(np.int64), minlength=1 << BITS)
    places = np.flatnonzero(total)
    return places, total[places]


def features(text: str | None, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of a text, of length one: dampened counts times rarity."""
    places, counts = ngrams(text)
    values = np.log1p(counts) * rarity[places]
    return places, values / np.sqrt((values**2).sum())


def follow_leader(rows: list, places: int, classes: int, passes: int = PASSES, rate: float = 1.0,
                  l1: float = 2e-4, l2: float = 1e-3) -> np.ndarray:
    """Weights (places and a bias x classes) after regularised-leader updates over rows of
    (places, values, class)."""
    lean, squares = np.zeros((places + 1, classes)), np.zeros((places + 1, classes))

    def weights(at):
        pull = lean[at]
        return np.where(np.abs(pull) <= l1, 0.0, (np.sign(pull) * l1 - pull) / ((1 + np.sqrt(squares[at])) / rate + l2))

    for _ in range(passes):
        for at, values, label in rows:
            at, values = np.append(at, places), np.append(values, 1.0)
            now = weights(at)
            error = _shares(values @ now)
            error[label] -= 1
            slope = values[:, None] * error
            lean[at] += slope - (np.sqrt(squares[at] + slope**2) - np.sqrt(squares[at])) / rate * now
            squares[at] += slope**2
    return weights(slice(None))


def _shares(sums: np.ndarray) -> np.ndarray:
    grown = np.exp(sums - sums.max(axis=-1, keepdims=True))
    return grown / grown.sum(axis=-1, keepdims=True)


def calibrated(sums: np.ndarray, labels: np.ndarray) -> float:
    """The temperature (of a fine scale from 0.05 to 20) under which the labels are
    likeliest; 1 without rows. One row more is taken to be wrong, so that rows that are all
    right don't make the model certain."""
    if not len(labels):
        return 1.0
    wrong = 1 / (len(labels) + 2)

    def loss(temperature: float) -> float:
        share = np.clip(_shares(sums / temperature)[np.arange(len(labels)), labels], 1e-12, 1 - 1e-12)
        return -((1 - wrong) * np.log(share) + wrong * np.log(1 - share)).mean()

    return float(min(np.geomspace(0.05, 20, 241), key=loss))


def _rarity(known: DataFrame, total: int) -> np.ndarray:
    """Smoothed inverse document frequency of every place, over all rows."""

    def holding(batches):
        rows = np.zeros(1 << BITS, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                rows[ngrams(text)[0]] += 1
        used = np.flatnonzero(rows)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(rows[used])], ["place", "rows"])

    counted = known.select("text").mapInArrow(holding, "place long, rows long").groupBy("place").agg(
        F.sum("rows").alias("rows")).toArrow()
    rows = np.zeros(1 << BITS)
    rows[counted["place"].to_numpy()] = counted["rows"].to_numpy()
    return np.log((total + 1) / (rows + 1)) + 1


def train(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
          sample_rows: int = SAMPLE_ROWS) -> Model:
    """A model of all languages in ``lang``; rows without a language or text are ignored.

    Rarity is counted over all rows. Weights are learnt from about ``sample_rows`` rows a
    language, chosen by a hash of key and text; a fifth of them only sets the temperature.
    """
    known = texts(docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.struct(F.xxhash64(key, text).alias("order"), F.col(lang).cast("string").alias("lang")).alias("about"),
        F.col(text).alias("content")), "about", "content").select("doc_id.*", "text")
    sizes = known.groupBy("lang").agg(F.count("*").alias("rows")).checkpoint()
    counts = {row.lang: row.rows for row in sizes.collect()}
    languages = sorted(counts)
    if not languages:
        return Model([UNDETERMINED], np.ones(1 << BITS), np.zeros(((1 << BITS) + 1, 1)), 1.0)
    rarity = _rarity(known, sum(counts.values()))
    number = {name: at for at, name in enumerate(languages)}

    def described(batches):
        for batch in batches:
            rows = [features(t, rarity) for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([number[name] for name in batch.column(1).to_pylist()], pa.int32()),
                pa.array([at.astype("<i4").tobytes() for at, _ in rows], pa.binary()),
                pa.array([values.astype("<f4").tobytes() for _, values in rows], pa.binary())],
                ["order", "label", "places", "values"])

    chosen = known.join(F.broadcast(sizes), "lang").where(
        F.pmod("order", F.lit(1_000_000)) * F.col("rows") < sample_rows * 1_000_000).select("order", "lang", "text")
    sample = chosen.mapInArrow(described, "order long, label int, places binary, values binary").withColumn(
        "aside", F.pmod(F.hash("order"), F.lit(5)) == 0).checkpoint()
    shards = max(1, sum(min(sample_rows, n) for n in counts.values()) // SHARD_ROWS)

    def unpacked(group: pd.DataFrame) -> list:
        return [(np.frombuffer(at, "<i4"), np.frombuffer(values, "<f4"), label)
                for at, values, label in zip(group["places"], group["values"], group["label"])]

    def learn(group: pd.DataFrame) -> pd.DataFrame:
        learnt = follow_leader(unpacked(group.sort_values(["order", "label"])), 1 << BITS, len(languages))
        return pd.DataFrame({"weights": [learnt.astype("<f4").tobytes()]})

    learnt = sample.where("not aside").withColumn("shard", F.pmod(F.xxhash64("order"), F.lit(shards))).groupBy(
        "shard").applyInPandas(learn, "weights binary").toPandas()["weights"]
    shape = (1 << BITS) + 1, len(languages)
    weights = np.mean([np.frombuffer(w, "<f4").reshape(shape) for w in learnt] or [np.zeros(shape)], axis=0)

    def sums(groups):
        for group in groups:
            yield pd.DataFrame({"label": group["label"], "sums": [
                (values @ weights[at] + weights[-1]).tolist() for at, values, _ in unpacked(group)]})

    aside = sample.where("aside").mapInPandas(sums, "label int, sums array<double>").toPandas()
    temperature = calibrated(np.array(aside["sums"].tolist()), aside["label"].to_numpy())
    return Model(languages, rarity, weights, temperature)


def identify(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``lang_pred`` and ``score``, its probability.

    A null text, or one without any letter, is ``und`` with score 0. Rows that repeat a
    key are judged each by its own text.
    """

    def judged(batches):
        for batch in batches:
            found, scores = [], []
            for value in batch.column(1).to_pylist():
                at, values = features(value, model.rarity)
                shares = _shares((values @ model.weights[at] + model.weights[-1]) / model.temperature)
                found.append(model.languages[int(shares.argmax())])
                scores.append(float(shares.max()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string()), pa.array(scores, pa.float64()),
                                              batch.column(2)], ["doc_id", "lang_pred", "score", "letters"])

    rows = texts(docs, key, text).withColumn("letters", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    told = rows.mapInArrow(judged, f"doc_id {key_type(docs, key)}, lang_pred string, score double, letters boolean")
    return told.select("doc_id", F.when(F.col("letters"), F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
                       F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt without the third of keys that is held out."""
    docs = read(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    told = identify(docs, train(docs.where(~held_out)))
    return told.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
