"""A table that is replaced as a whole, in one step.

Every publication goes into a new folder ``<root>/v=N``. A folder counts once it
is complete (Spark's ``_SUCCESS`` marker, written last): until then readers see
the publication before it, and one that stopped half-way is overwritten by the
next. Earlier folders stay for readers that still use them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ratelens.session import list_children, path_exists


@dataclass(frozen=True)
class PublishedTable:
    spark: SparkSession
    root: str
    schema: str

    def version(self) -> int:
        """Number of the latest complete publication, 0 if there is none."""
        return max((int(name.removeprefix("v=")) for name in list_children(self.spark, self.root)
                    if name.startswith("v=") and path_exists(self.spark, f"{self.root}/{name}/_SUCCESS")), default=0)

    def read(self) -> DataFrame:
        version = self.version()
        if not version:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/v={version:08d}")

    def publish(self, rows: DataFrame) -> DataFrame:
        """Replace the table by ``rows``, which may be computed from it."""
        rows.write.mode("overwrite").parquet(f"{self.root}/v={self.version() + 1:08d}")
        return self.read()
