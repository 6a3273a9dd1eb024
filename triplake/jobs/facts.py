"""Build one fact table over the trips of all services.

Each service's rows are freed of exact copies while all of its own columns are
still there, so trips that differ only in a column the fact table leaves out
stay apart.  The table is replaced as a whole: a rerun never doubles trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake import schemas
from triplake.operators.aggregates import union_all
from triplake.operators.joins import broadcast_if_small
from triplake.session import run_database, run_folder
from triplake.sinks.tables import replace_table
from triplake.sources.tables import TripTables

MEASURES = {"passenger_count": "double", "trip_distance": "double", "total_amount": "double"}


def service_facts(trips: DataFrame, name: str) -> DataFrame:
    """One service's distinct trips under the fact table's column names."""
    service = schemas.service(name)

    def own(column: str, data_type: str):
        return (F.col(column) if column in trips.columns else F.lit(None)).cast(data_type).alias(column)

    return trips.distinct().select(
        F.lit(name).alias("service"), own("dispatching_base_num", "string"),
        F.col(service.pickup).alias("pickup_datetime"), F.col(service.dropoff).alias("dropoff_datetime"),
        F.col(service.pickup_zone).cast("bigint").alias("pickup_location_id"),
        F.col(service.dropoff_zone).cast("bigint").alias("dropoff_location_id"),
        *(own(column, data_type) for column, data_type in MEASURES.items()))


def with_zone_names(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Borough and zone of both ends; null where the id is null or unknown."""
    for end in ("pickup", "dropoff"):
        names = zones.select(F.col("LocationID").cast("bigint").alias(f"{end}_location_id"),
                             F.col("Borough").alias(f"{end}_borough"), F.col("Zone").alias(f"{end}_zone"))
        facts = facts.join(broadcast_if_small(names), f"{end}_location_id", "left")
    return facts.select("service", "dispatching_base_num", "pickup_datetime", "dropoff_datetime",
                        "pickup_location_id", "pickup_borough", "pickup_zone",
                        "dropoff_location_id", "dropoff_borough", "dropoff_zone", *MEASURES)


def build_trip_facts(spark: SparkSession, tables_dir: str, table: str | None = None,
                     folder: str | None = None) -> DataFrame:
    """Replace ``table`` (files under ``folder``) by the trips of all services; return it."""
    tables = TripTables(spark, tables_dir)
    facts = union_all(service_facts(tables.service(name), name) for name in schemas.SERVICE_ORDER)
    return replace_table(with_zone_names(facts, tables.zones()),
                         table or f"{run_database(spark, 'facts')}.trip_facts", folder or run_folder(spark, "trip_facts"))


TRIP_FACTS_SQL = """
WITH facts AS (
    SELECT 'fhvhv' AS service, dispatching_base_num, pickup_datetime, dropoff_datetime, "PULocationID" AS pu,
           "DOLocationID" AS dropped, NULL::DOUBLE AS passenger_count, NULL::DOUBLE AS trip_distance,
           NULL::DOUBLE AS total_amount FROM (SELECT DISTINCT * FROM hv_trips)
    UNION ALL SELECT 'fhv', dispatching_base_num, pickup_datetime, "dropOff_datetime", "PUlocationID", "DOlocationID",
                     NULL, NULL, NULL FROM (SELECT DISTINCT * FROM fhv_trips)
    UNION ALL SELECT 'green', NULL, lpep_pickup_datetime, lpep_dropoff_datetime, "PULocationID", "DOLocationID",
                     passenger_count, trip_distance, total_amount FROM (SELECT DISTINCT * FROM green_trips)
    UNION ALL SELECT 'yellow', NULL, tpep_pickup_datetime, tpep_dropoff_datetime, "PULocationID", "DOLocationID",
                     passenger_count, trip_distance, total_amount FROM (SELECT DISTINCT * FROM yellow_trips))
SELECT service, dispatching_base_num, timezone('UTC', pickup_datetime) AS pickup_datetime,
       timezone('UTC', dropoff_datetime) AS dropoff_datetime, pu::BIGINT AS pickup_location_id,
       p."Borough" AS pickup_borough, p."Zone" AS pickup_zone, dropped::BIGINT AS dropoff_location_id,
       d."Borough" AS dropoff_borough, d."Zone" AS dropoff_zone, passenger_count, trip_distance, total_amount
FROM facts LEFT JOIN taxi_zones p ON pu = p."LocationID" LEFT JOIN taxi_zones d ON dropped = d."LocationID"
"""
