"""Survey responses as a stream: the latest answer per contact and wave.

Responses are read with Structured Streaming from the file source, parsed
as in the batch loader and aggregated per (contact, wave, fiscal year) with
``max_by`` on (submitted_at, response_id). There is no watermark: an answer
may arrive months after its wave and must still replace an older one, so
the state holds one row per triple (the size of the output table itself).
The state lives in the checkpoint; each trigger's changed rows are upserted
into the output table, partitioned by fiscal year and wave, replacing only
the partitions the trigger touched, all of them at once. The upsert is idempotent, so a
restart from the checkpoint (which replays an unfinished trigger) neither loses nor
double-counts an answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.plans.survey import latest_of, parse_responses
from cohortlens.session import shared_dir
from cohortlens.sources.parts import read_parts
from cohortlens.sources.tables import SCHEMAS
from cohortlens.streaming.upsert import upsert_partitions

KEYS = ["contact_key", "wave", "fiscal_year"]
PARTITIONS = ["fiscal_year", "wave"]
OUTPUT_COLUMNS = ["contact_key", "wave", "fiscal_year", "response_id", "nps_code", "raw_score",
                  "nps_category", "submitted_at", "answers"]
#: Every trigger rewrites the partitions it touches, so it takes many files.
FILES_PER_TRIGGER = 200


def latest_answer_stream(spark: SparkSession, source: str, base_path: str,
                         files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Streaming DataFrame of the latest parsed answer per triple."""
    raw = (spark.readStream.schema(SCHEMAS["survey_response"])
           .option("basePath", base_path).option("maxFilesPerTrigger", files_per_trigger)
           .parquet(source))
    parsed = parse_responses(raw).where("_valid")
    return latest_of(parsed).select(*OUTPUT_COLUMNS)


def run_response_stream(spark: SparkSession, source: str, base_path: str, out_dir: str,
                        files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Process every file under ``source`` not yet in the checkpoint, upsert the
    changed rows, stop, and return the output table."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        # The merge reads the batch three times; keep it instead of running
        # the stateful aggregation again for each read.
        kept = batch.persist()
        try:
            upsert_partitions(out_dir, "latest", kept, KEYS, PARTITIONS)
        finally:
            kept.unpersist()

    query = (latest_answer_stream(spark, source, base_path, files_per_trigger)
             .writeStream.outputMode("update").foreachBatch(upsert)
             .option("checkpointLocation", f"{out_dir}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_parts(spark, out_dir, "latest", latest_answer_stream(spark, source, base_path).schema)


def survey_response_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the survey_response table of ``data_dir`` into the latest-answer table."""
    out = (out_dir or shared_dir(spark, "survey_response_stream")).rstrip("/")
    base = data_dir.rstrip("/")
    # The stream reads folders or patterns; this pattern fits the one table only.
    return run_response_stream(spark, f"{base}/survey_response.parque[t]", base, out).withColumn(
        "answers", F.col("answers").cast("bigint"))
