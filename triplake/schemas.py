"""Declared schemas of the trip services and the zone lookup.

The four services spell their columns differently (``lpep_`` and ``tpep_``
prefixes for the taxi services, ``dropOff_datetime`` and ``PUlocationID`` in
the for-hire files), so every job takes its column names from the
:class:`Service` description instead of hard-coding them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Column names and types of the high-volume for-hire trip files.
FHVHV_SCHEMA = T.StructType([
    T.StructField("dispatching_base_num", T.StringType(), True),
    T.StructField("pickup_datetime", T.TimestampType(), True),
    T.StructField("dropoff_datetime", T.TimestampType(), True),
    T.StructField("PULocationID", T.IntegerType(), True),
    T.StructField("DOLocationID", T.IntegerType(), True),
    T.StructField("SR_Flag", T.StringType(), True),
    T.StructField("Affiliated_base_number", T.StringType(), True),
])

# Column names and types of the zone lookup file.
ZONES_SCHEMA = T.StructType([
    T.StructField("LocationID", T.IntegerType(), True),
    T.StructField("Borough", T.StringType(), True),
    T.StructField("Zone", T.StringType(), True),
    T.StructField("service_zone", T.StringType(), True),
])

# Column names and types of the other for-hire trip files, in file order.
FHV_SCHEMA = T.StructType([
    T.StructField("dispatching_base_num", T.StringType(), True),
    T.StructField("pickup_datetime", T.TimestampType(), True),
    T.StructField("dropOff_datetime", T.TimestampType(), True),
    T.StructField("PUlocationID", T.IntegerType(), True),
    T.StructField("DOlocationID", T.IntegerType(), True),
    T.StructField("SR_Flag", T.StringType(), True),
    T.StructField("Affiliated_base_number", T.StringType(), True),
])

# Column names and types of the street-hail (green) taxi files, in file order.
GREEN_SCHEMA = T.StructType([
    T.StructField("VendorID", T.IntegerType(), True),
    T.StructField("lpep_pickup_datetime", T.TimestampType(), True),
    T.StructField("lpep_dropoff_datetime", T.TimestampType(), True),
    T.StructField("store_and_fwd_flag", T.StringType(), True),
    T.StructField("RatecodeID", T.IntegerType(), True),
    T.StructField("PULocationID", T.IntegerType(), True),
    T.StructField("DOLocationID", T.IntegerType(), True),
    T.StructField("passenger_count", T.IntegerType(), True),
    T.StructField("trip_distance", T.DoubleType(), True),
    T.StructField("fare_amount", T.DoubleType(), True),
    T.StructField("extra", T.DoubleType(), True),
    T.StructField("mta_tax", T.DoubleType(), True),
    T.StructField("tip_amount", T.DoubleType(), True),
    T.StructField("tolls_amount", T.DoubleType(), True),
    T.StructField("ehail_fee", T.DoubleType(), True),
    T.StructField("improvement_surcharge", T.DoubleType(), True),
    T.StructField("total_amount", T.DoubleType(), True),
    T.StructField("payment_type", T.IntegerType(), True),
    T.StructField("trip_type", T.IntegerType(), True),
    T.StructField("congestion_surcharge", T.DoubleType(), True),
])

# Column names and types of the medallion (yellow) taxi files, in file order.
YELLOW_SCHEMA = T.StructType([
    T.StructField("VendorID", T.LongType(), True),
    T.StructField("tpep_pickup_datetime", T.TimestampType(), True),
    T.StructField("tpep_dropoff_datetime", T.TimestampType(), True),
    T.StructField("passenger_count", T.DoubleType(), True),
    T.StructField("trip_distance", T.DoubleType(), True),
    T.StructField("RatecodeID", T.DoubleType(), True),
    T.StructField("store_and_fwd_flag", T.StringType(), True),
    T.StructField("PULocationID", T.LongType(), True),
    T.StructField("DOLocationID", T.LongType(), True),
    T.StructField("payment_type", T.LongType(), True),
    T.StructField("fare_amount", T.DoubleType(), True),
    T.StructField("extra", T.DoubleType(), True),
    T.StructField("mta_tax", T.DoubleType(), True),
    T.StructField("tip_amount", T.DoubleType(), True),
    T.StructField("tolls_amount", T.DoubleType(), True),
    T.StructField("improvement_surcharge", T.DoubleType(), True),
    T.StructField("total_amount", T.DoubleType(), True),
    T.StructField("congestion_surcharge", T.DoubleType(), True),
    T.StructField("airport_fee", T.DoubleType(), True),
])

_SCHEMAS = {
    "fhvhv": FHVHV_SCHEMA,
    "zones": ZONES_SCHEMA,
    "fhv": FHV_SCHEMA,
    "green": GREEN_SCHEMA,
    "yellow": YELLOW_SCHEMA,
}


def schema_by_name(name: str) -> T.StructType:
    """Look a declared schema up by name; an unknown name is an error."""
    try:
        return _SCHEMAS[name]
    except KeyError:
        known = ", ".join(sorted(_SCHEMAS))
        raise ValueError(f"unknown schema name {name!r}; known: {known}") from None


@dataclass(frozen=True)
class Service:
    """One trip service: its table, file prefix and the columns jobs use."""

    name: str
    table: str
    pickup: str
    dropoff: str
    pickup_zone: str
    dropoff_zone: str
    schema: T.StructType

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


SERVICES = {
    "fhvhv": Service("fhvhv", "hv_trips", "pickup_datetime", "dropoff_datetime",
                     "PULocationID", "DOLocationID", FHVHV_SCHEMA),
    "fhv": Service("fhv", "fhv_trips", "pickup_datetime", "dropOff_datetime",
                   "PUlocationID", "DOlocationID", FHV_SCHEMA),
    "green": Service("green", "green_trips", "lpep_pickup_datetime", "lpep_dropoff_datetime",
                     "PULocationID", "DOLocationID", GREEN_SCHEMA),
    "yellow": Service("yellow", "yellow_trips", "tpep_pickup_datetime", "tpep_dropoff_datetime",
                      "PULocationID", "DOLocationID", YELLOW_SCHEMA),
}

SERVICE_ORDER = ["fhvhv", "fhv", "green", "yellow"]


def lake_schema(name: str) -> T.StructType:
    """A service's columns and those of its year and month folders in the lake."""
    months = [T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())]
    return T.StructType([*service(name).schema.fields, *months])


def service(name: str) -> Service:
    try:
        return SERVICES[name]
    except KeyError:
        raise ValueError(f"unknown service {name!r}; known: {', '.join(SERVICE_ORDER)}") from None
