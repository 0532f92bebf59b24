"""A persistent table that is replaced as a whole, one version at a time.

Versions live in ``<root>/v=<n>``; ``<root>/current`` lists those written completely.  A
version counts only once it is listed, so readers and restarted jobs never see half a
table.  Older versions stay for readers that still use them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, ddl: str):
        self.spark = spark
        self.root = root
        self.ddl = ddl

    def version(self) -> int:
        """The newest complete version, 0 if there is none."""
        try:
            return self.spark.read.schema("version INT").parquet(f"{self.root}/current").agg(F.max("version")).first()[0] or 0
        except AnalysisException:
            return 0

    def read(self) -> DataFrame:
        version = self.version()
        if version == 0:
            return self.spark.createDataFrame([], self.ddl)
        return self.spark.read.schema(self.ddl).parquet(f"{self.root}/v={version}")

    def replace(self, rows: DataFrame) -> None:
        """Write ``rows``, which may come from the table itself, as the next version."""
        version = self.version() + 1
        rows.write.mode("overwrite").parquet(f"{self.root}/v={version}")
        self.spark.range(1).select(F.lit(version).alias("version")).write.mode("append").parquet(f"{self.root}/current")
