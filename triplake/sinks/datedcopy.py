"""A copy of trips by pickup date that takes in new source files and leaves the rest alone.

Each refresh reads only source files that no earlier one took in, and writes
their rows to folders of its own, one for each pickup date.  A ledger entry,
written last, lists the files and makes the refresh count.  A refresh that
stopped halfway has no entry: readers skip its folders, and the next refresh
takes its files in again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triplake.functions import timeparts as tp
from triplake.sources.filesystem import FileSystem

LEDGER = "number int, refresh string, anew boolean, file string"
MAX_RECORDS_PER_FILE = 5_000_000


class DatedCopy:
    """Trips under ``root``, in folders by refresh and ``pickup_date``, ordered by ``cluster`` within each date.

    A date's rows are dealt to files by ranges of the cluster column, and every
    file carries a Bloom filter of it, so a lookup of one value skips most files.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, pickup: str, cluster: str):
        self.spark, self.root, self.pickup, self.cluster = spark, root.rstrip("/"), pickup, cluster
        self.schema = schema

    def _entries(self) -> list:
        """Ledger rows that count: those since the copy was last begun anew."""
        if not FileSystem(self.spark).exists(f"{self.root}/ledger"):
            return []
        rows = self.spark.read.schema(LEDGER).parquet(f"{self.root}/ledger").collect()
        begun = max((r.number for r in rows if r.anew), default=0)
        return [r for r in rows if r.number >= begun]

    def refresh(self, files: Iterable[str], read: Callable[[list[str]], DataFrame],
                max_records_per_file: int = MAX_RECORDS_PER_FILE) -> bool:
        """Take in those of ``files`` that are new; ``read`` gives their rows.  Returns whether there were any.

        If a file taken in before is no longer among ``files``, the copy begins anew.
        """
        known, files = self._entries(), set(files)
        anew = not known or not {r.file for r in known} <= files
        new = sorted(files if anew else files - {r.file for r in known})
        if not new:
            return False
        number, name = max((r.number for r in known), default=0) + 1, uuid.uuid4().hex
        rows = read(new).select(*self.schema.names, tp.calendar_date(self.pickup).alias("pickup_date"))
        order = ["pickup_date", self.cluster, self.pickup]
        (rows.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("pickup_date")
             .option("maxRecordsPerFile", max_records_per_file)
             .option(f"parquet.bloom.filter.enabled#{self.cluster}", "true")
             .parquet(f"{self.root}/trips/refresh={name}"))
        entry = self.spark.createDataFrame([(number, name, anew, file) for file in new], LEDGER)
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/ledger")
        return True

    def trips(self) -> DataFrame:
        """All rows taken in, with ``pickup_date`` and the ``refresh`` that wrote them (its number)."""
        numbers = {r.refresh: r.number for r in self._entries()}
        folders = [f"{self.root}/trips/refresh={name}" for name in numbers]
        schema = T.StructType([*self.schema.fields, T.StructField("pickup_date", T.DateType()),
                               T.StructField("refresh", T.StringType())])
        if not folders:
            return self.spark.createDataFrame([], schema).withColumn("refresh", F.col("refresh").cast("int"))
        rows = self.spark.read.schema(schema).option("basePath", f"{self.root}/trips").parquet(*folders)
        number = F.create_map(*(F.lit(x) for pair in numbers.items() for x in pair))
        return rows.withColumn("refresh", F.element_at(number, F.col("refresh")))
