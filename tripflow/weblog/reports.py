"""Batch reports on parsed log records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    pmod,
    spark_partition_id,
    when,
)

from tripflow.functions.ratios import safe_divide
from tripflow.functions.times import SECONDS_PER_MINUTE, floor_timestamp
from tripflow.operators.running import with_preceding_max
from tripflow.storage.scratch import materialize
from tripflow.weblog.records import request_seconds, status_code

# Frequent-items sketch size. The count error is at most 3.5 / size of the total request count.
SKETCH_COUNTERS = 8_192
_SKETCH_ERROR = 3.5 / SKETCH_COUNTERS
_SKETCH_MERGE_TASKS = 512


def lateness_by_minute(records: DataFrame, watermark_seconds: int = 3) -> DataFrame:
    """Count the records a watermark on request time would treat as late, per arrival minute.

    A record's lag is how far its request time trails the maximum among earlier arrivals. It is
    late if the lag exceeds `watermark_seconds`. Records without a valid request time are excluded.
    """
    counts = records.groupBy(
        "received_at", request_seconds().alias("requested")
    ).count()
    valid_counts = materialize(counts, "request-times").where(
        col("requested").isNotNull()
    )
    lag = greatest(col("newest") - col("requested"), lit(0))
    return (
        with_preceding_max(valid_counts, "received_at", "requested", "newest")
        .groupBy(
            floor_timestamp(col("received_at"), SECONDS_PER_MINUTE).alias(
                "minute_start"
            )
        )
        .agg(
            F.sum("count").alias("record_count"),
            F.sum(when(lag > watermark_seconds, col("count")).otherwise(0)).alias(
                "late_count"
            ),
            F.max(lag).alias("max_lag_seconds"),
        )
    )


def heavy_hitter_resources(records: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find resources with at least `min_share` of all requests, in one pass and fixed memory.

    Each task builds a frequent-items sketch. Only the sketches are shuffled, and they are merged
    in two stages so that no single task receives all of them. The threshold is `min_share` minus
    the sketch's error bound, so there are no false negatives.
    """
    threshold = min_share - _SKETCH_ERROR
    if threshold < 2 * _SKETCH_ERROR:
        raise ValueError(
            f"The sketch cannot resolve shares below {3 * _SKETCH_ERROR:.4f}"
        )
    sketch_size = lit(SKETCH_COUNTERS)
    max_items = lit(int(1 / (threshold - _SKETCH_ERROR)) + 1)
    sketch = call_function("approx_top_k_accumulate", col("resource"), sketch_size)
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), sketch_size)
    top_items = call_function("approx_top_k_estimate", col("sketch"), max_items)
    return (
        records.where(col("resource") != "")
        .withColumn("lane", pmod(spark_partition_id(), _SKETCH_MERGE_TASKS))
        .groupBy("lane")
        .agg(sketch.alias("sketch"), count("*").alias("requests"))
        # Unlike a global aggregation, grouping by a constant returns no rows for empty input.
        .groupBy(lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("requests").alias("total_requests"))
        .select(inline(top_items).alias("resource", "approx_count"), "total_requests")
        .where(col("approx_count") >= threshold * col("total_requests"))
    )


def detect_server_outages(
    records: DataFrame,
    min_error_rate: float = 0.25,
    min_errors: int = 2,
    max_gap_minutes: int = 5,
) -> DataFrame:
    """Detect server outages by grouping nearby minutes with a high 5xx error rate.

    A minute is failing if its 5xx responses reach both `min_errors` and `min_error_rate`. Low
    traffic does not imply recovery, so an outage spans gaps of up to `max_gap_minutes` non-failing
    minutes. Only failing minutes contribute to the counts or are sorted by the global window.
    """
    minute = col("minute")
    errors = col("error_count")
    responses = col("response_count")
    failing_minutes = (
        records.withColumn("status", status_code())
        .groupBy(
            floor_timestamp(col("received_at"), SECONDS_PER_MINUTE).alias("minute")
        )
        .agg(
            count("status").alias("response_count"),
            count_if(col("status").between(500, 599)).alias("error_count"),
        )
        .where((errors >= min_errors) & (errors >= min_error_rate * responses))
    )
    one_minute = expr("INTERVAL '1' MINUTE")
    minute_window = Window.orderBy(minute)
    continues_outage = minute <= F.lag(minute).over(minute_window) + one_minute * (
        max_gap_minutes + 1
    )
    return (
        failing_minutes.withColumn("starts", ~continues_outage.eqNullSafe(True))
        .withColumn("run", count_if("starts").over(minute_window))
        .groupBy("run")
        .agg(
            F.min(minute).alias("spell_start"),
            (F.max(minute) + one_minute).alias("spell_end"),
            F.sum(responses).alias("response_count"),
            F.sum(errors).alias("error_count"),
            F.max(safe_divide(errors, responses)).alias("peak_error_rate"),
        )
        .drop("run")
    )
