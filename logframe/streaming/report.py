"""The score-distribution report maintained over a stream of conversion rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logframe.operators.aggregates import DEFAULT_THRESHOLDS, below_counts, ratio_name, ratios_from_counts
from logframe.plans.conversion import huoshan_flag
from logframe.sources.tables import CONVERSION_SCORES_SCHEMA

BATCH = "batch_id"
REPORT_KEYS = ["is_huoshan", "effect_type"]


# Snapshots kept; a batch overwrites the oldest.
SNAPSHOTS = 4


def _write_snapshot(updates: str):
    """Write each batch's snapshot of all groups: the last one with the groups that the batch changed."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, slot = batch.sparkSession, batch_id % SNAPSHOTS
        changed = batch.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        for other in range(SNAPSHOTS):
            # A replayed batch must not read its own first attempt, and other slots hold earlier batches only.
            if other != slot:
                try:
                    changed = changed.unionByName(spark.read.schema(changed.schema).parquet(f"{updates}/slot={other}"))
                except AnalysisException:
                    continue  # fewer batches than slots so far
        counts = [c for c in changed.columns if c not in (*REPORT_KEYS, BATCH)]
        newest = changed.groupBy(*REPORT_KEYS).agg(F.max_by(F.struct(*counts), BATCH).alias("_lf_c"))
        newest.select(*REPORT_KEYS, "_lf_c.*", F.lit(batch_id).cast("bigint").alias(BATCH)).coalesce(1).write.mode(
            "overwrite"
        ).parquet(f"{updates}/slot={slot}")

    return write


def score_report_stream(
    spark: SparkSession,
    landing: str,
    updates: str,
    checkpoint: str,
    thresholds: Sequence[float] = DEFAULT_THRESHOLDS,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    state_partitions: int = 8,
) -> StreamingQuery:
    """Keep per-group counts of arriving conversion rows in checkpointed state.

    Groups are (Huoshan flag, effect type). Each micro-batch emits the groups
    it changed (update mode) with their running counts and writes them, with the
    unchanged groups of the last snapshot, as a new snapshot in place of the
    oldest of four; :func:`read_report` turns the newest counts per group into
    ratios. The state store and the batch id in each snapshot make a restart
    neither lose nor double-count rows.

    The state holds one row per group, however much data arrives, so it is
    kept in ``state_partitions`` partitions (fixed in the checkpoint at the
    first start) rather than one per shuffle partition of the session. The
    setting is made on a sibling session, leaving the caller's session alone.
    """
    try:
        stream_session = spark.newSession()
        stream_session.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    except Exception:
        # Remote sessions have no sibling sessions; the state then follows the caller's setting.
        stream_session = spark
    reader = stream_session.readStream.schema(CONVERSION_SCORES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(landing).select(huoshan_flag().alias("is_huoshan"), "effect_type", "pcvr")
    counts = rows.groupBy(*REPORT_KEYS).agg(*below_counts("pcvr", thresholds), F.count(F.lit(1)).alias("total_cnt"))
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_write_snapshot(updates))
    )
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def read_report(spark: SparkSession, updates: str, thresholds: Sequence[float] = DEFAULT_THRESHOLDS) -> DataFrame:
    """The current report: for each group its counts from the newest batch, as rounded ratios."""
    counts = [ratio_name(t, "below_") for t in thresholds] + ["total_cnt"]
    schema = "is_huoshan boolean, effect_type string, " + ", ".join(f"{c} bigint" for c in counts) + f", {BATCH} bigint"
    try:
        log = spark.read.schema(schema).option("basePath", updates).parquet(updates)
    except AnalysisException:
        # No batch has been written yet: the report has no groups.
        log = spark.createDataFrame([], schema)
    newest = log.groupBy(*REPORT_KEYS).agg(F.max_by(F.struct(*counts), F.col(BATCH)).alias("_lf_c"))
    flat = newest.select(*REPORT_KEYS, *[F.col("_lf_c").getField(c).alias(c) for c in counts])
    return flat.select(*REPORT_KEYS, *ratios_from_counts(thresholds, "total_cnt", 4), "total_cnt")
