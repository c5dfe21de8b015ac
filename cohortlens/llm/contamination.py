"""Benchmark passages in training texts.

The windows of the benchmark's words are hashed and sent to every executor, and the
windows of each text are looked up there. Only keys, places and hashes take part in
this, so a benchmark too large to be sent makes short rows move. Each text then meets its own
hits, which are confirmed word by word; words inside a confirmed window count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.grams import let, to_all, windows, words
from cohortlens.llm.rows import read


def _benchmark_windows(items: DataFrame, item: str, text: str, size: int) -> DataFrame:
    """``gram``, ``phrase`` (its words) and the ``items`` in which the window occurs."""
    split = items.select(F.col(item).cast("string").alias("item"), words(F.col(text)).alias("words"))

    def of(length: int) -> DataFrame:
        fits = F.size("words") >= size if length == size else F.size("words") == length
        each = split.where(fits).select("item", "words", F.posexplode(windows(F.col("words"), length)).alias("at", "gram"))
        return each.select("gram", F.slice("words", F.col("at") + 1, F.lit(length)).alias("phrase"), "item")

    found = of(size)
    for length in range(1, size):
        found = found.unionByName(of(length))
    return found.groupBy("gram", "phrase").agg(F.collect_set("item").alias("items"))


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = 10, key: str = "doc_id", text: str = "text",
                   item: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``n_words``, ``n_hit`` (words inside a
    benchmark window) and ``items`` (ascending, as text).

    An item with fewer words than ``window`` is one window; one without words can't
    be hit. A null or empty text has no words. Repeated rows repeat their result.
    """
    known = _benchmark_windows(items, item, item_text, window).checkpoint()
    lengths = [r[0] for r in known.select(F.size("phrase")).distinct().collect()]  # at most ``window`` of them
    body = docs.select(F.col(key).alias("doc_id"), F.xxhash64(F.col(text)).alias("content"), F.col(text).alias("text"))
    row = body.withColumn("words", words(F.col("text")))
    grams = [F.struct(F.lit(length).alias("length"), windows(F.col("words"), length).alias("grams")) for length in lengths or [window]]
    each = row.select("doc_id", "content", F.inline(F.array(*grams))).select(
        "doc_id", "content", "length", F.posexplode("grams").alias("at", "gram"))
    found = each.join(to_all(known), "gram").where(F.size("phrase") == F.col("length"))
    found = found.groupBy("doc_id", "content").agg(F.collect_set(F.struct("at", "phrase", "items")).alias("found"))
    found = found.select(F.col("doc_id").alias("_hit_id"), F.col("content").alias("_hit_content"), "found").checkpoint()

    same = F.col("doc_id").eqNullSafe(F.col("_hit_id")) & (F.col("content") == F.col("_hit_content"))
    stands = lambda hit: F.slice("words", hit["at"] + 1, F.size(hit["phrase"])) == hit["phrase"]
    # Hits grow with the texts, so both are dealt by document, once, at any size.
    spans = body.join(found, same, "left").withColumn("words", words(F.col("text"))).select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.coalesce(F.array_sort(F.filter("found", stands)), F.array().cast(found.schema["found"].dataType)).alias("hits"))
    covered = F.aggregate(
        "hits", F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda so_far, hit: let(hit["at"] + F.size(hit["phrase"]), lambda end: F.struct(
            (so_far["words"] + F.greatest(F.lit(0), end - F.greatest(so_far["end"], hit["at"]))).alias("words"),
            F.greatest(so_far["end"], end).alias("end"))),
        lambda total: total["words"].cast("long"))
    return spans.select("doc_id", "n_words", covered.alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(
        F.transform("hits", lambda hit: hit["items"])))).alias("items"))


def drop_contaminated(docs: DataFrame, items: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The documents without a benchmark window, with all their columns."""
    hit = benchmark_hits(docs, items, key=key, **options).where("n_hit > 0").select(F.col("doc_id").alias("_hit_key"))
    return docs.join(hit, docs[key].eqNullSafe(hit["_hit_key"]), "left_anti")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages of ten words in every document."""
    found = benchmark_hits(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
