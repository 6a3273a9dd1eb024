"""Joins of trips to the zone dimension.

The zone lookup is a dimension of a few hundred rows, so it is broadcast -
but only after its size is checked: a lookup larger than the limit falls back
to an ordinary shuffle join that Spark (and AQE's skew handling) plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows, and of bytes written as JSON, that a dimension may have to be broadcast.
BROADCAST_ROW_LIMIT = 1_000_000
BROADCAST_BYTE_LIMIT = 128 << 20


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                   max_bytes: int = BROADCAST_BYTE_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and about ``max_bytes`` bytes.

    The check reads at most ``max_rows + 1`` rows, so its cost is bounded.
    """
    size = F.octet_length(F.to_json(F.struct("*")))
    rows, size = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum(size)).first()
    return rows <= max_rows and (size or 0) <= max_bytes


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it is small enough.

    Nothing is cached: Spark would answer later reads of the same files from
    the cache, and rows that arrived in between would be missing.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def join_pickup_zone(trips: DataFrame, zones: DataFrame, pickup_col: str = "PULocationID",
                     max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Inner join of trips to the zone of their pickup id.

    Trips with a null or unknown id drop out; a zone id repeated in the
    lookup would repeat the trip, exactly as SQL's inner join does.
    """
    dim = broadcast_if_small(
        zones.select(F.col("LocationID").alias("__zone_id"), "Borough", "Zone", "service_zone"),
        max_rows,
    )
    joined = trips.join(dim, trips[pickup_col] == dim["__zone_id"], "inner")
    return joined.drop("__zone_id")


def join_zone_pair(trips: DataFrame, zones: DataFrame, pickup_col: str = "PULocationID",
                   dropoff_col: str = "DOLocationID",
                   max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join the zone lookup twice: once as pickup zone, once as drop-off zone.

    Both ids must match a zone.  Attributes come out as ``pickup_borough``,
    ``pickup_zone``, ``pickup_service_zone`` and the ``dropoff_`` trio.
    """
    dim = zones.select("LocationID", "Borough", "Zone", "service_zone")
    small = fits_broadcast(dim, max_rows)
    pu = dim.select(F.col("LocationID").alias("__pu_id"),
                    F.col("Borough").alias("pickup_borough"),
                    F.col("Zone").alias("pickup_zone"),
                    F.col("service_zone").alias("pickup_service_zone"))
    do = dim.select(F.col("LocationID").alias("__do_id"),
                    F.col("Borough").alias("dropoff_borough"),
                    F.col("Zone").alias("dropoff_zone"),
                    F.col("service_zone").alias("dropoff_service_zone"))
    if small:
        pu, do = F.broadcast(pu), F.broadcast(do)
    out = trips.join(pu, trips[pickup_col] == pu["__pu_id"], "inner")
    out = out.join(do, out[dropoff_col] == do["__do_id"], "inner")
    return out.drop("__pu_id", "__do_id")
