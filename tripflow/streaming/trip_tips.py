"""Daily tips per route, updated incrementally as trip files arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, year

from tripflow.operators.columns import prevent_filter_pushdown
from tripflow.streaming.runner import StreamingJob
from tripflow.streaming.sinks import upsert_sink
from tripflow.trips.routes import with_route
from tripflow.trips.tips import tip_totals


def route_daily_tips(trips: DataFrame, zones: DataFrame, folder: str) -> StreamingJob:
    """Aggregate tips by pickup date and route from a typed trip stream and a static zone lookup.

    Trips can arrive months late, so there is no watermark. State holds one row per day and
    route, and each trigger upserts the changed days into a table partitioned by year.
    """
    dated_trips = prevent_filter_pushdown(trips, "pickup_at").where(
        col("pickup_at").isNotNull()
    )
    pickup_date = col("pickup_at").cast("date").alias("pickup_date")
    totals = tip_totals(with_route(dated_trips, zones), pickup_date, "route")
    return upsert_sink(totals, ["pickup_date", "route"], year("pickup_date"), folder)
