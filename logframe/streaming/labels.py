"""Exposures labelled by the conversions that follow them, as both arrive."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logframe.sources.tables import INSTANCES_SCHEMA, POSITIVE_LABELS_SCHEMA

EXPOSURE = ["req_id", "item_id", "time"]
WAIT = 86_400
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def label_exposures_stream(
    spark: SparkSession,
    exposures: str,
    conversions: str,
    updates: str,
    checkpoint: str,
    wait: int = WAIT,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Match exposures and conversions from two landing folders; a conversion counts up to ``wait`` seconds after the exposure.

    The state holds the times of both per request and item. It has no watermark, because
    a row counts however late it comes; it is kept on disk and spread over
    ``state_partitions`` (the session's shuffle partitions if not given, fixed at the
    first start). Each batch writes the exposures it touched to a folder of its own under
    ``updates``, which a repeated batch writes again; :func:`read_labels` puts them
    together. These settings are made on a sibling session.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    if state_partitions:
        session.conf.set("spark.sql.shuffle.partitions", str(state_partitions))

    def arriving(schema: str, folder: str) -> DataFrame:
        reader = session.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(folder)

    none = F.lit(None).cast("bigint")
    shown = arriving(INSTANCES_SCHEMA, exposures).select("req_id", "item_id", "time", none.alias("label_time"))
    reported = arriving(POSITIVE_LABELS_SCHEMA, conversions).select("req_id", "item_id", none.alias("time"), "label_time")
    times = shown.unionByName(reported).groupBy("req_id", "item_id").agg(
        F.collect_set("time").alias("times"), F.collect_set("label_time").alias("label_times")
    )
    matched = times.select("req_id", "item_id", F.explode("times").alias("time"), "label_times").select(
        *EXPOSURE, F.array_min(F.filter("label_times", lambda at: at.between(F.col("time"), F.col("time") + wait))).alias("converted_at")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates}/batch={batch_id}")

    writer = matched.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def read_labels(spark: SparkSession, updates: str, now: int | None = None, wait: int = WAIT) -> DataFrame:
    """``req_id, item_id, time, label, converted_at``: every exposure delivered so far, once.

    ``converted_at`` is the first conversion within the wait, and ``label`` 1 if there is
    one. With ``now``, an exposure without a conversion is left out until its wait is over.
    """
    schema = "req_id string, item_id bigint, time bigint, converted_at bigint"
    try:
        delivered = spark.read.schema(schema).parquet(updates)
    except AnalysisException:
        # No batch has been written yet.
        delivered = spark.createDataFrame([], schema)
    # A later delivery can only add a conversion or find an earlier one.
    found = delivered.groupBy(*EXPOSURE).agg(F.min("converted_at").alias("converted_at"))
    if now is not None:
        found = found.where(F.col("converted_at").isNotNull() | (F.col("time") + wait < now))
    return found.select(*EXPOSURE, F.col("converted_at").isNotNull().cast("int").alias("label"), "converted_at")
