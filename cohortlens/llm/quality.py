"""Text quality by logistic regression on hashed word n-grams.

Words, and pairs of neighbouring ones, are hashed into a fixed number of weights.
Training follows the regularised leader over a bounded sample of labelled texts, in
parallel shards whose weights are averaged. A score is the sparse dot product of a
text's n-grams with the weights.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.rows import read, texts
from cohortlens.llm.shingles import Powers, mixed

BITS = 18
#: Labelled rows of the sample, in expectation, and of one shard.
SAMPLE_ROWS, SHARD_ROWS = 16_000, 4_000
KEEP_SCORE = 0.7

#: White space 0, letters and digits 1, other ASCII characters 2.
KIND = np.full(256, 2, np.uint8)
KIND[[9, 10, 11, 12, 13, 32]] = 0
KIND[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1


def features(text: str | None, powers: Powers) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of a text's n-grams: logarithmic counts of length one.

    Runs of letters and runs of signs are words of their own, in their own case; a
    word that repeats the one before it counts as the sign of repetition. Place 0 is
    the bias, all that an empty text has.
    """
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    kind = KIND[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([3], kind, [3])))) if len(data) else np.zeros(1, int)
    starts, ends = edges[:-1], edges[1:]
    if len(data):
        starts, ends = starts[kind[starts] > 0], ends[kind[edges[:-1]] > 0]
    words = powers.hashes(data, starts, ends)
    words[1:][words[1:] == words[:-1]] = 1
    pairs = mixed(words[1:] ^ mixed(words[:-1] + np.uint64(2)))
    places, counts = np.unique(np.concatenate((words, pairs)) >> np.uint64(64 - BITS), return_counts=True)
    values = np.log1p(counts)
    values /= max(np.sqrt((values**2).sum()), 1e-9)
    keep = places > 0
    return np.concatenate(([0], places[keep])).astype(np.int64), np.concatenate(([1.0], values[keep]))


def follow_leader(rows, weights_count: int, prior: float, updates: int = 16_000, rate: float = 0.5,
                  l1: float = 1e-3, l2: float = 1.0) -> np.ndarray:
    """Weights after regularised-leader updates over the rows (places, values, label);
    each place has a learning rate of its own. There are four passes at least, more
    where the rows are too few for that many ``updates``."""
    lean, squares = np.zeros(weights_count), np.zeros(weights_count)

    def weights(at):
        pull = lean[at]
        return np.where(np.abs(pull) <= l1, 0.0,
                        (np.sign(pull) * l1 - pull) / ((1 + np.sqrt(squares[at])) / rate + l2))

    for _ in range(max(4, updates // len(rows))):
        for places, values, label in rows:
            now = weights(places)
            slope = (1 / (1 + np.exp(-(prior + now @ values))) - label) * values
            lean[places] += slope - (np.sqrt(squares[places] + slope**2) - np.sqrt(squares[places])) / rate * now
            squares[places] += slope**2
    return weights(slice(None))


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
          sample_rows: int = SAMPLE_ROWS) -> tuple[np.ndarray, float]:
    """Weights and prior log-odds from the labelled texts.

    ``sample_rows`` bounds the rows learnt from, chosen by a hash of their key; labels
    other than 0 and 1 are ignored. Without labels every text scores 0.9.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(
        F.col(key).alias("known_id"), F.col(label).alias("label"))
    good, total = known.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("*")).first()
    prior = float(np.log((good + 9) / (total - good + 1)))
    share = min(1.0, sample_rows / max(total, 1))
    chosen = known.where(F.pmod(F.xxhash64("known_id"), F.lit(1_000_000)) < share * 1_000_000)
    shards = max(1, round(share * total / SHARD_ROWS))
    rows = texts(docs, key, text)
    rows = rows.join(F.broadcast(chosen), rows["doc_id"] == chosen["known_id"]).select(
        F.xxhash64("doc_id").alias("order"), "text", "label", F.pmod(F.hash("doc_id"), F.lit(shards)).alias("shard"))

    def learn(group: pd.DataFrame) -> pd.DataFrame:
        powers, group = Powers(), group.sort_values(["order", "text"])
        learnt = follow_leader([(*features(t, powers), y) for t, y in zip(group["text"], group["label"])],
                               1 << BITS, prior)
        return pd.DataFrame({"weights": [learnt.astype("<f4").tobytes()]})

    learnt = rows.groupBy("shard").applyInPandas(learn, "weights binary").toPandas()["weights"]
    return np.mean([np.frombuffer(w, "<f4") for w in learnt] or [np.zeros(1 << BITS, "<f4")], axis=0), prior


def quality_score(text: Column, model: tuple[np.ndarray, float]) -> Column:
    """Probability that a text is good; null counts as an empty text."""
    weights, prior = model

    def scores(batches):
        powers = Powers()
        for batch in batches:
            sums = [weights[places] @ values for places, values in (features(t, powers) for t in batch)]
            yield pd.Series(1 / (1 + np.exp(-(prior + np.array(sums, dtype=float)))))

    scores.__annotations__ = {"batches": "Iterator[pd.Series]", "return": "Iterator[pd.Series]"}
    return F.pandas_udf(scores, "double", F.PandasUDFType.SCALAR_ITER)(text)


def keep_good(docs: DataFrame, labels: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents that the classifier accepts, with all their columns."""
    return docs.where(quality_score(F.col(text), train(docs, labels, text=text, **options)) >= KEEP_SCORE)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt without the quarter of keys that is held out."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    held_out = lambda key: F.crc32(key.cast("string")) % 4 == 2
    model = train(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = texts(docs).select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                                quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))
