"""Streaming log flatteners with an exactly-once file sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logframe.plans.ad_log import flatten_ad_log
from logframe.plans.rec_log import flatten_rec_log
from logframe.sources.tables import REC_LOG_SCHEMA


def _run(df: DataFrame, sink: str, checkpoint: str, available_now: bool, fmt: str) -> StreamingQuery:
    writer = df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start(sink)
        query.awaitTermination()
        return query
    return writer.start(sink)


def flatten_ad_log_stream(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Flatten ad log text files as they land in ``landing`` and append the rows to ``sink``.

    Lines are read as text (schema fixed: one ``value`` column) and parsed
    in the stream, so a malformed line gives no rows and never stops it. The
    file sink commits each batch in its metadata log, which makes output
    exactly-once across restarts from the same ``checkpoint``. With
    ``available_now`` the call processes what has landed and returns;
    otherwise the running query is returned for the caller to stop.
    """
    reader = spark.readStream.schema("value string")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _run(flatten_ad_log(reader.text(landing)), sink, checkpoint, available_now, fmt)


def flatten_rec_log_stream(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Flatten recommendation records (Parquet files with the fixed nested schema) as they land."""
    reader = spark.readStream.schema(REC_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _run(flatten_rec_log(reader.parquet(landing)), sink, checkpoint, available_now, fmt)
