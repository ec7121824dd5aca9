"""Tests that trip deduplication is exact and task size stays bounded as the input grows."""

from pyspark.sql.functions import expr, lit

from tests.support import measured_work, collect_sorted_rows, table
from tripflow.functions.times import Period
from tripflow.jobs.trip_cleaning import classify_trips

# Synthetic trip used as the template for test rows.
BASE_TRIP = dict(
    fleet="yellow",
    source_file="file.csv",
    pickup_datetime="2023-02-01 10:00:00",
    dropoff_datetime="2023-02-01 10:30:00",
    passenger_count="1",
    trip_distance="2",
    pulocationid=1,
    dolocationid=1,
    payment_type="1",
    fare_amount="10",
    tip_amount="0",
)


def make_classified_trips(spark, size, **overrides):
    """Classify `size` copies of `BASE_TRIP` generated in a single partition.

    `overrides` maps column names to SQL expressions, which may reference `id`.
    """
    columns = {name: lit(value) for name, value in BASE_TRIP.items()}
    columns |= {name: expr(value).cast("string") for name, value in overrides.items()}
    trips = (
        spark.range(size, numPartitions=1)
        .withColumns(columns)
        .withColumnRenamed("id", "row_id")
    )
    return classify_trips(
        trips, table(spark, "locationid bigint", [(1,)]), Period.year(2023)
    )


def count_by_outcome(trips):
    return dict(collect_sorted_rows(trips.groupBy("outcome").count()))


def test_task_memory_does_not_scale_with_input_partition_size(spark):
    def measure_task_memory(distinct_count):
        with measured_work(spark) as metrics:
            trips = make_classified_trips(
                spark, distinct_count + 100, trip_distance=f"id % {distinct_count}"
            )
            assert count_by_outcome(trips) == {"clean": distinct_count, "repeat": 100}
        return metrics["task_memory"]

    assert measure_task_memory(800_000) < 1.5 * measure_task_memory(1_000)


def test_skewed_duplicates_are_distributed_across_tasks(spark):
    with measured_work(spark) as metrics:
        assert count_by_outcome(make_classified_trips(spark, 600_000)) == {
            "clean": 1,
            "repeat": 599_999,
        }
    assert metrics["task_rows"] < 600_000


def test_hash_collisions_are_not_treated_as_duplicates(spark):
    # Spark's hash functions skip nulls, so swapping a null with an adjacent value causes a collision.
    overrides = dict(
        passenger_count="if(id = 1, null, 1)", trip_distance="if(id = 1, 1, null)"
    )
    actual = collect_sorted_rows(
        make_classified_trips(spark, 3, **overrides), "row_id", "outcome"
    )
    assert actual == [(0, "clean"), (1, "clean"), (2, "repeat")]
