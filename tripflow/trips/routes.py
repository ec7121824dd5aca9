"""Join trips to the zone lookup table.

The lookup is a stored table of a few hundred rows, so Spark knows its size and broadcasts it,
which avoids shuffling trips. A lookup above the broadcast threshold falls back to a shuffle
join, where adaptive query execution splits skewed partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, month, when

ZONE_ID_COLUMNS = {"pickup": "pulocationid", "dropoff": "dolocationid"}


def filter_known_zones(df: DataFrame, zones: DataFrame, *id_columns: str) -> DataFrame:
    """Keep rows where every column in `id_columns` matches a zone ID in the lookup."""
    for column in id_columns:
        df = df.join(zones.select(col("locationid").alias(column)), column, "left_semi")
    return df


def with_route(
    trips: DataFrame, zones: DataFrame, keep_unknown: bool = False
) -> DataFrame:
    """Add the pickup and drop-off borough, zone and service zone, plus `route` and pickup `month`.

    Routes are formatted as '<pickup borough> to <drop-off borough>', omitting null boroughs.
    Trips with a null or unknown zone ID are dropped or, with `keep_unknown`, get a null route.
    """
    for end, join_key in ZONE_ID_COLUMNS.items():
        lookup = zones.select(
            col("locationid").alias(join_key),
            col("borough").alias(f"{end}_borough"),
            col("zone_name").alias(f"{end}_zone"),
            col("service_zone").alias(f"{end}_service_zone"),
            lit(True).alias(f"{end}_known"),
        )
        trips = trips.join(lookup, join_key, "left" if keep_unknown else "inner")
    route = concat_ws(" to ", "pickup_borough", "dropoff_borough")
    if keep_unknown:
        route = when(col("pickup_known") & col("dropoff_known"), route)
    enriched_df = trips.withColumns({"route": route, "month": month("pickup_at")})
    return enriched_df.drop("pickup_known", "dropoff_known")


def enriched_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Build the trip table for analysts, with zone names, route and month in place of zone IDs."""
    return with_route(trips, zones).select(
        "row_id",
        "pickup_at",
        "dropoff_at",
        "passenger_count",
        "trip_distance",
        "payment_type",
        "fare_amount",
        "tip_amount",
        *(
            f"{end}_{name}"
            for end in ZONE_ID_COLUMNS
            for name in ("borough", "zone", "service_zone")
        ),
        "route",
        "month",
    )
