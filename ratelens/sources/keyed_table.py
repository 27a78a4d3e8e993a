"""A keyed Parquet table kept current by adding the rows of new rating files.

A merge writes only what the new files contribute, one row per key:

    <root>/v=00000001/data/     the new files' rows
    <root>/v=00000001/files/    the names of these files

Readers combine the rows of a key over all merges. ``fold`` does that once for
all merges so far and stores the result, with all names, under ``base=N``;
readers then start from there. A folder counts only once its ``files`` are
complete (Spark's ``_SUCCESS`` marker, written last), so a merge or fold stopped
half-way leaves a folder that readers ignore and the next one overwrites. A file
already listed is skipped, so merging it again changes nothing. Folders that a
fold replaced can be removed by the operator of the table; the jobs here never
delete.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.session import list_children, path_exists


@dataclass(frozen=True)
class KeyedTable:
    spark: SparkSession
    root: str
    schema: str
    combine: Callable[[DataFrame], DataFrame]  # several rows per key to one

    def _complete(self, kind: str) -> list[int]:
        return sorted(int(name.removeprefix(f"{kind}=")) for name in list_children(self.spark, self.root)
                      if name.startswith(f"{kind}=") and path_exists(self.spark, f"{self.root}/{name}/files/_SUCCESS"))

    def _parts(self) -> list[str]:
        """The newest base and the merges after it."""
        bases = self._complete("base")[-1:]
        return [f"{self.root}/base={n:08d}" for n in bases] + [
            f"{self.root}/v={n:08d}" for n in self._complete("v") if n > max(bases, default=0)]

    def _read(self, folder: str, schema: str) -> DataFrame:
        parts = [f"{part}/{folder}" for part in self._parts()]
        return self.spark.read.schema(schema).parquet(*parts) if parts else self.spark.createDataFrame([], schema)

    def current_version(self) -> int:
        return max(self._complete("v"), default=0)

    def read(self) -> DataFrame:
        """One row per key over everything merged (empty before the first merge)."""
        return self.combine(self._read("data", self.schema))

    def merged_files(self) -> DataFrame:
        return self._read("files", "source_file string")

    def merge(self, lines: DataFrame, reduce: Callable[[DataFrame], DataFrame]) -> int:
        """Add the files in ``lines`` that were not merged before; returns their number.

        ``reduce`` turns their lines into table rows. Nothing is written when
        there is no new file.
        """
        merged = self.merged_files().select(F.col("source_file").alias("merged"))
        new = lines.join(merged, F.col("source_file").eqNullSafe(F.col("merged")), "left_anti")
        if new.isEmpty():
            return 0
        target = f"{self.root}/v={self.current_version() + 1:08d}"
        reduce(new).write.mode("overwrite").parquet(f"{target}/data")
        new.select("source_file").distinct().write.mode("overwrite").parquet(f"{target}/files")
        return self.spark.read.parquet(f"{target}/files").count()

    def fold(self) -> None:
        """Store one row per key, so that readers need not combine all merges so far."""
        target = f"{self.root}/base={self.current_version():08d}"
        if target not in self._parts():
            self.read().write.mode("overwrite").parquet(f"{target}/data")
            self.merged_files().write.mode("overwrite").parquet(f"{target}/files")
