"""Clickstream analysis of page views and page transitions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, substring_index, when

from tripflow.functions.ratios import safe_divide
from tripflow.functions.times import to_epoch_seconds
from tripflow.operators.joins import join_lookup
from tripflow.operators.running import with_preceding_aggregate
from tripflow.storage.scratch import materialize
from tripflow.weblog.records import SESSION_GAP_SECONDS, is_ok_get

_ARRIVAL_ORDER_COLUMNS = ["received_at", "line_id", "record_no"]


def filter_page_views(records: DataFrame) -> DataFrame:
    """Keep successful GETs with a non-empty hostname and a `page` ending in `/` or `.html`.

    `page` is the resource without its query string.
    """
    page = substring_index("resource", "?", 1)
    is_page = page.endswith("/") | page.endswith(".html")
    views = records.where((col("hostname") != "") & is_ok_get() & is_page)
    return views.select("hostname", *_ARRIVAL_ORDER_COLUMNS, page.alias("page"))


def _transition_struct(from_page: Column, to_page: Column, count: int) -> Column:
    return struct(
        from_page.alias("from_page"), to_page.alias("to_page"), lit(count).alias("n")
    )


def count_page_transitions(
    records: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Count page transitions within sessions, with each one's share of its source page's total.

    A null page marks session entry or exit, and a gap over `gap_seconds` starts a new session.
    Each view emits an exit transition that the next view in the session retracts. This requires
    only the previous view, and a high-volume host is spread across many tasks.
    """
    views = materialize(filter_page_views(records), "views").withColumn(
        "view", struct(*_ARRIVAL_ORDER_COLUMNS, "page")
    )
    idle_seconds = to_epoch_seconds(col("received_at")) - to_epoch_seconds(
        col("before.received_at")
    )
    prev_page = when(idle_seconds <= gap_seconds, col("before.page"))
    page = col("view.page")
    null_page = lit(None).cast("string")
    deltas = array(
        _transition_struct(prev_page, page, 1),
        _transition_struct(page, null_page, 1),
        _transition_struct(prev_page, null_page, -1),
    )
    transitions = materialize(
        with_preceding_aggregate(
            views.drop("page"),
            ["hostname"],
            _ARRIVAL_ORDER_COLUMNS,
            F.max,
            "view",
            "before",
        )
        .select(inline(deltas))
        .groupBy("from_page", "to_page")
        .agg(F.sum("n").alias("move_count"))
        .where(col("move_count") > 0),
        "moves",
    )
    # Wrap the join key in a struct to make the join null-safe.
    transitions = transitions.withColumn("origin", struct("from_page"))
    totals = transitions.groupBy("origin").agg(F.sum("move_count").alias("all_moves"))
    share = safe_divide(col("move_count"), col("all_moves")).alias("move_share")
    with_totals = join_lookup(transitions, totals, ["origin"])
    return with_totals.select("from_page", "to_page", "move_count", share)
