"""Jobs that join what the ad log served to the conversion scores of the same creatives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logframe.functions.nested import parse_json
from logframe.functions.tags import first_tag_containing
from logframe.operators.aggregates import DEFAULT_THRESHOLDS, below_counts, ratio_name, ratios_from_counts
from logframe.plans.ad_log import flatten_ad_log
from logframe.sources.tables import read_table


def arm_exposure_lift(spark: SparkSession, root: str) -> DataFrame:
    """Per experiment arm, the scores of the creatives served under its requests, and their lift over all arms.

    Both sides are reduced to one row per (arm, creative) before they are joined,
    so neither a busy arm nor a runaway creative multiplies rows.
    """
    served = flatten_ad_log(read_table(spark, root, "ad_log_lines"), tags=True)
    served = served.select(first_tag_containing("ppsABTag").alias("arm"), F.col("rsp_creative_id").alias("creative_id")).distinct()

    value = F.when(~F.isnan("pcvr"), F.col("pcvr"))
    scores = read_table(spark, root, "conversion_scores").withColumn("arm", first_tag_containing("ppsABTag"))
    per_pair = scores.groupBy("arm", "creative_id").agg(
        *below_counts("pcvr", DEFAULT_THRESHOLDS),
        F.count(F.lit(1)).alias("total_cnt"),
        F.sum(value).alias("sum"),
        F.count(value).alias("scored"),
    )
    below = [ratio_name(t, "below_") for t in DEFAULT_THRESHOLDS]
    per_arm = (
        per_pair.join(served, ["arm", "creative_id"])
        .groupBy("arm")
        .agg(
            F.count(F.lit(1)).alias("creatives"),
            *[F.sum(c).alias(c) for c in (*below, "total_cnt", "sum", "scored")],
        )
    )
    # One row per arm is left, so the totals over all arms may go through one task.
    means = {
        "mean_pcvr": F.try_divide("sum", "scored"),
        "overall": F.expr("try_divide(sum(sum) over (), sum(scored) over ())"),
    }
    return per_arm.withColumns(means).select(
        "arm",
        "creatives",
        "total_cnt",
        *ratios_from_counts(DEFAULT_THRESHOLDS, "total_cnt", 4),
        "mean_pcvr",
        F.try_divide("mean_pcvr", "overall").alias("lift"),
    )


def creative_ctr_by_slot(spark: SparkSession, root: str) -> DataFrame:
    """Per ad slot and day, the mean predicted click rate of the creatives that conversion rows name there.

    The ad log is reduced to one row per (day, creative) and the conversion rows to
    their distinct (day, slot, creative) before the join.
    """
    ad = flatten_ad_log(read_table(spark, root, "ad_log_lines"), keep=["dt"])
    ad = ad.groupBy("dt", F.col("rsp_creative_id").alias("creative_id")).agg(
        F.count(F.lit(1)).alias("ad_rows"), F.sum("rsp_pctr").alias("pctr")
    )
    slot = parse_json("extra_info", "slot_id bigint").getField("slot_id").alias("slot_id")
    slots = read_table(spark, root, "conversion_scores").select("dt", "creative_id", slot)
    slots = slots.where(F.col("slot_id").isNotNull()).distinct()
    return (
        slots.join(ad, ["dt", "creative_id"])
        .groupBy("slot_id", "dt")
        .agg(
            F.count(F.lit(1)).alias("creatives"),
            F.sum("ad_rows").alias("ad_rows"),
            (F.sum("pctr") / F.sum("ad_rows")).alias("mean_pctr"),
        )
    )
