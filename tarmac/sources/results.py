"""The five result tables: declared schemas, atomic commits and readers.

A store is a folder.  Every write of result tables goes into a fresh
``builds/<build id>/`` folder; only when all of them are written is one small
file appended to the ``commits`` log, naming the folder of each table.  Readers
resolve each table through the log, so a build that stops part-way leaves
nothing a reader can see, and a rerun simply writes and commits a new build.
A whole build commits its five tables in one file, so they never mix with the
rows of another build.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Declared columns of each result table, in stored order.
RESULT_SCHEMAS: dict[str, str] = {
    "airport_data": "ORIGIN_AIRPORT_NAME string, LATITUDE double, LONGITUDE double, "
                    "AVG_DELAY double, TOTAL_FLIGHTS bigint, CLUSTER bigint",
    "flights_sample": "AIRLINE_NAME string, ARRIVAL_DELAY double, SEASON string, MONTH bigint",
    "model_metrics": "Metric string, Value double",
    "feature_importance": "Feature string, Importance double",
    "confusion_matrix": "Actual string, Predicted_OnTime bigint, Predicted_Delayed bigint",
}
RESULT_TABLES = tuple(RESULT_SCHEMAS)

# Declared keys; they document the grain and are checked after a build, never enforced on write.
DECLARED_KEYS: dict[str, tuple[str, ...]] = {
    "airport_data": ("ORIGIN_AIRPORT_NAME",),
    "flights_sample": (),
    "model_metrics": ("Metric",),
    "feature_importance": ("Feature",),
    "confusion_matrix": ("Actual",),
}

_COMMIT_SCHEMA = "build_id string, committed_at timestamp, table_name string, location string"


def declared_schema(table: str) -> StructType:
    return StructType.fromDDL(RESULT_SCHEMAS[table])


def conform_result(df: DataFrame, table: str) -> DataFrame:
    """Select and cast ``df`` to the declared columns of ``table``, in order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared_schema(table).fields])


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Replace whatever table is at ``path`` with ``df``'s rows and schema; read it back.

    No index column is added, and nothing of the earlier table survives.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


class ResultStore:
    """Committed result tables under one root folder.

    The commit log holds one row per table and commit: which build folder
    holds the table's current rows.  A build appends the rows of all its
    tables as a single file, so they become visible together.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def _commits(self) -> str:
        return f"{self.root}/commits"

    def _build_dir(self, build_id: str) -> str:
        return f"{self.root}/builds/{build_id}"

    def locations(self) -> dict[str, str]:
        """Current folder of each committed table: one row per table, however long the log is."""
        try:
            log = self.spark.read.schema(_COMMIT_SCHEMA).parquet(self._commits)
        except Exception as err:
            # A store that was never committed to has no log yet.
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return {}
            raise
        newest = F.max_by("location", F.struct("committed_at", "build_id"))
        return dict(log.groupBy("table_name").agg(newest).collect())

    def path(self, table: str) -> str:
        loc = self.locations().get(table)
        if loc is None:
            raise FileNotFoundError(f"table {table} was never committed in {self.root}")
        return loc

    def read(self, table: str) -> DataFrame:
        """The committed rows of ``table``."""
        return self.spark.read.parquet(self.path(table))

    def tables(self) -> dict[str, DataFrame]:
        """All committed tables as of one look at the log, so that they come from one build."""
        return {name: self.spark.read.parquet(location) for name, location in self.locations().items()}

    def publish(self, tables: dict[str, DataFrame]) -> str:
        """Write the given result tables, then commit them together; return the build id.

        Tables are written first into the new build's own folder.  Until the
        commit file appears, readers keep seeing the previous tables.
        """
        unknown = set(tables) - set(RESULT_TABLES)
        if unknown:
            raise ValueError(f"not result tables: {sorted(unknown)}")
        build_id = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
        rows = []
        for name in RESULT_TABLES:
            if name not in tables:
                continue
            location = f"{self._build_dir(build_id)}/{name}"
            conform_result(tables[name], name).write.mode("overwrite").parquet(location)
            rows.append((name, location))
        # One time for all tables, so that of two overlapping builds the later one wins as a whole.
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        commit = self.spark.createDataFrame([(build_id, now, *row) for row in rows], _COMMIT_SCHEMA)
        commit.coalesce(1).write.mode("append").parquet(self._commits)
        return build_id

    def publish_build(self, tables: dict[str, DataFrame]) -> str:
        """Commit a whole build: all five tables, visible together."""
        missing = set(RESULT_TABLES) - set(tables)
        if missing:
            raise ValueError(f"a build needs all result tables; missing {sorted(missing)}")
        return self.publish(tables)

    def create_missing(self) -> list[str]:
        """Commit an empty, declared-schema table for each table never committed; return their names."""
        present = self.locations()
        missing = [t for t in RESULT_TABLES if t not in present]
        if missing:
            self.publish({t: self.spark.createDataFrame([], declared_schema(t)) for t in missing})
        return missing

    def row_counts(self) -> DataFrame:
        """One row per result table: table_name and its committed row_count."""
        tables = self.tables()
        parts = [
            tables[name].agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
            .select(F.lit(name).alias("table_name"), "row_count")
            for name in RESULT_TABLES
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def load_tables(store: ResultStore) -> dict[str, DataFrame]:
    """The five tables of the newest build, each read once and kept in memory for later reports.

    Reports made from the returned tables agree with each other even if another
    build is committed meanwhile; load again to see that one.
    """
    return {name: table.cache() for name, table in store.tables().items()}
