"""A versioned table kept as plain Parquet: every version is a full copy.

Layout under the table's root folder:

* ``data/version=<n>/``: the rows of version ``n``;
* ``history/``: one row per committed version (version, committed_at,
  operation, row_count).

A version becomes visible only when its history row is written, after its
data, so readers never see an unfinished version. Replacing the contents and
updating rows both add a version; older versions stay readable. There is a
single writer per table. Users who need cheap or concurrent updates should use
a table format with its own commit protocol.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HISTORY_SCHEMA = "version bigint, committed_at timestamp, operation string, row_count bigint"


class VersionedTable:
    """A table under ``root`` whose contents change only by adding versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Versions this writer knows of; the history is read once, then kept
        # current by this (single) writer's own commits.
        self._bounds: tuple[int | None, int | None] | None = None

    @property
    def data_path(self) -> str:
        return f"{self.root}/data"

    @property
    def history_path(self) -> str:
        return f"{self.root}/history"

    def history(self) -> DataFrame:
        """Committed versions in commit order."""
        try:
            hist = self.spark.read.schema(HISTORY_SCHEMA).parquet(self.history_path)
        except Exception as err:  # no version committed yet
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
            hist = self.spark.createDataFrame([], HISTORY_SCHEMA)
        return hist.orderBy("version")

    def _known(self) -> tuple[int | None, int | None]:
        if self._bounds is None:
            row = self.history().agg(F.min("version").alias("lo"), F.max("version").alias("hi")).first()
            self._bounds = (row["lo"], row["hi"]) if row is not None else (None, None)
        return self._bounds

    def current_version(self) -> int | None:
        """The latest committed version, or None before the first commit."""
        return self._known()[1]

    def earliest_version(self) -> int | None:
        """The first version ever written, even after later replaces."""
        return self._known()[0]

    def read(self, version: int | None = None) -> DataFrame:
        """Rows of ``version`` (default: the current one), read by partition pruning."""
        v = self.current_version() if version is None else version
        if v is None:
            raise ValueError(f"table at {self.root} has no committed version")
        return (self.spark.read.parquet(self.data_path)
                .where(F.col("version") == F.lit(v)).drop("version"))

    def commit(self, df: DataFrame, operation: str = "overwrite") -> int:
        """Write ``df`` as the next version, then record it in the history."""
        version = (self.current_version() or 0) + 1
        path = f"{self.data_path}/version={version}"
        df.write.mode("overwrite").parquet(path)
        rows = self.spark.read.parquet(path).count()
        record = self.spark.range(1).select(
            F.lit(version).cast("bigint").alias("version"),
            F.current_timestamp().alias("committed_at"),
            F.lit(operation).alias("operation"),
            F.lit(rows).cast("bigint").alias("row_count"))
        record.write.mode("append").parquet(self.history_path)
        earliest = self.earliest_version()
        self._bounds = (version if earliest is None else earliest, version)
        return version

    def replace(self, df: DataFrame) -> int:
        """Create or replace the contents as a new version."""
        return self.commit(df, "overwrite")

    def update_where(self, condition: Column, assignments: dict[str, Column]) -> int:
        """Set columns on rows where ``condition`` is true, as a new version.

        Rows where the condition is false or null keep their values. The whole
        current version is rewritten, as copy-on-write does.
        """
        current = self.read()
        hit = F.coalesce(condition, F.lit(False))
        updated = current.withColumns({
            c: F.when(hit, v.cast(current.schema[c].dataType)).otherwise(F.col(c))
            for c, v in assignments.items()})
        return self.commit(updated.select(*current.columns), "overwrite")
