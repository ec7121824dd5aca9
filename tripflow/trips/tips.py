"""Tip aggregations by month and route.

Average tips are per trip, and trips with a null tip are included in the denominator.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, col, count, count_if, lag, when

from tripflow.functions.ratios import exact_average, safe_divide
from tripflow.operators.columns import prevent_filter_pushdown
from tripflow.operators.ranking import top_k
from tripflow.trips.routes import with_route

TOP_ROUTES = 10


def _with_average_tip(totals: DataFrame) -> DataFrame:
    return totals.withColumn(
        "avg_tip", safe_divide(col("total_tip"), col("trip_count"))
    )


def tip_totals(trips: DataFrame, *keys: str | Column) -> DataFrame:
    """Compute `trip_count`, `total_tip` and `avg_tip` per group, for batch or streaming input."""
    totals = trips.groupBy(*keys).agg(
        count("*").alias("trip_count"), F.sum("tip_amount").alias("total_tip")
    )
    return _with_average_tip(totals)


def merge_tip_totals(totals: DataFrame, *keys: str, **aggregates: Column) -> DataFrame:
    """Re-aggregate `tip_totals` rows by `keys`, along with any additional `aggregates`."""
    merged_df = totals.groupBy(*keys).agg(
        F.sum("trip_count").alias("trip_count"),
        F.sum("total_tip").cast("decimal(22,2)").alias("total_tip"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    return _with_average_tip(merged_df).select(
        *keys, "trip_count", "total_tip", "avg_tip", *aggregates
    )


def route_month_tips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate tips by month of year and route. Trips without a pickup time get a null month."""
    return tip_totals(with_route(trips, zones), "month", "route")


def is_zero_tip() -> Column:
    """Return a predicate that is true if `total_tip` is exactly zero, and false if all tips are null."""
    return col("total_tip").eqNullSafe(0)


def order_by_average_tip_desc() -> list[Column]:
    """Return sort keys for exact average tip descending, breaking ties by month and route."""
    average = exact_average(col("total_tip"), col("trip_count"))
    return [average.desc_nulls_last(), asc_nulls_last("month"), asc("route")]


def zero_tip_routes(totals: DataFrame) -> DataFrame:
    """Return the `route_month_tips` rows where nobody tipped or reversals offset all tips."""
    return totals.where(is_zero_tip()).select("month", "route", "trip_count")


def top_routes(totals: DataFrame, k: int = TOP_ROUTES) -> DataFrame:
    """Return the top `k` rows of `route_month_tips` by average tip, with no minimum trip count."""
    ranked_df = top_k(totals, order_by_average_tip_desc(), k)
    return ranked_df.select("top_rank", "month", "route", "trip_count", "avg_tip")


def compute_monthly_tip_trends(totals: DataFrame) -> DataFrame:
    """Compute each route's monthly trend and year-to-date tips from one year of `route_month_tips`."""
    window = Window.partitionBy("route").orderBy("month")

    def lag_one_month(value: Column) -> Column:
        is_consecutive = lag("month").over(window) == col("month") - 1
        return when(is_consecutive, lag(value).over(window))

    current = col("exact_average")
    prior = lag_one_month(current)
    trend = (
        when(current > prior, "up")
        .when(current < prior, "down")
        .when(current == prior, "same")
    )
    return totals.withColumn(
        "exact_average", exact_average(col("total_tip"), col("trip_count"))
    ).select(
        "route",
        "month",
        "avg_tip",
        lag_one_month(col("avg_tip")).alias("previous_avg_tip"),
        trend.alias("trend"),
        F.sum("total_tip").over(window).cast("decimal(22,2)").alias("year_to_date_tip"),
    )


def filter_paid_trips(trips: DataFrame) -> DataFrame:
    """Keep trips with a positive fare and a non-null, non-negative tip."""
    amounts = prevent_filter_pushdown(trips, "fare_amount", "tip_amount")
    return amounts.where((col("fare_amount") > 0) & (col("tip_amount") >= 0))


def summarize_tips_by_payment_type(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute tip metrics per route and payment type for trips that pass `filter_paid_trips`.

    Cash tips are recorded as zero, so the mix of payment types explains much of a route's tips.
    """
    tip = col("tip_amount")
    passengers = col("passenger_count")
    grouped = with_route(filter_paid_trips(trips), zones).groupBy(
        "route", "payment_type"
    )
    return grouped.agg(
        count("*").alias("trip_count"),
        safe_divide(F.sum(tip), F.sum("fare_amount")).alias("tip_rate"),
        safe_divide(count_if(tip == 0), count("*")).alias("zero_tip_share"),
        safe_divide(F.sum(when(passengers > 0, tip)), F.sum(passengers)).alias(
            "tip_per_passenger"
        ),
    )


def compare_fleets(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compare trip counts and average tips of the yellow and green fleets by month and route."""
    fleets = ("yellow", "green")
    counts = {fleet: count_if(col("fleet") == fleet) for fleet in fleets}
    tips = {
        fleet: F.sum(when(col("fleet") == fleet, col("tip_amount"))) for fleet in fleets
    }
    return (
        with_route(trips, zones)
        .groupBy("month", "route")
        .agg(
            *(counts[fleet].alias(f"{fleet}_count") for fleet in fleets),
            safe_divide(counts["green"], counts["yellow"] + counts["green"]).alias(
                "green_share"
            ),
            *(
                safe_divide(tips[fleet], counts[fleet]).alias(f"{fleet}_avg_tip")
                for fleet in fleets
            ),
        )
    )
