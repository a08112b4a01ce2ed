"""The build job and the result-table queries: create, overwrite, scan, load and validate.

``run_build`` is the job a data team schedules: three inputs in, five stored
tables out, all computed and written before one commit makes them visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarmac.operators import profile as prof
from tarmac.plans.common import clean
from tarmac.plans.results import REPORT_ROWS, airport_data, build_store, built_store, flights_sample
from tarmac.session import new_run_dir
from tarmac.sources.results import (
    DECLARED_KEYS,
    RESULT_TABLES,
    ResultStore,
    declared_schema,
    load_tables,
    overwrite_table as replace_table,
)
from tarmac.sources.tables import read_inputs, read_table


def run_build(
    spark: SparkSession, data_dir: str, results_root: str, report_rows: int | None = REPORT_ROWS
) -> DataFrame:
    """Build the five result tables from the inputs in ``data_dir`` into the store at ``results_root``.

    Readers see either the previous build or this one, never a mix, and a build
    that stops part-way leaves nothing to repair: run it again.  ``report_rows``
    is the size of the stored report sample, or None for all flights.  Returns
    the committed row count of each table.
    """
    return build_store(read_inputs(spark, data_dir), results_root, report_rows).row_counts()


def build_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole build on the inputs as they are now, and report each committed table's row count."""
    return run_build(spark, data_dir, new_run_dir(spark, "results"))


def airport_segmentation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile and cluster airports, store ``airport_data`` and return the stored rows."""
    store = ResultStore(spark, new_run_dir(spark, "results"))
    store.publish({"airport_data": airport_data(spark, data_dir)})
    return store.read("airport_data")


def create_result_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create any missing result table empty, and list the declared columns of all five.

    Running it twice changes nothing: tables that exist keep their rows and schema.
    """
    store = ResultStore(spark, new_run_dir(spark, "results"))
    store.create_missing()
    store.create_missing()
    rows = []
    for name in RESULT_TABLES:
        schema = spark.read.parquet(store.path(name)).schema
        rows += [(name, i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")


def overwrite_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the airport profile over an earlier table of other columns, twice, and read it back."""
    path = new_run_dir(spark, "overwritten-table")
    earlier = read_table(spark, data_dir, "airlines").withColumn("EXTRA", F.lit(1))
    earlier.write.mode("overwrite").parquet(path)
    profile = prof.airport_profile(clean(spark, data_dir))
    replace_table(profile, path)
    return replace_table(profile, path)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored ``airport_data`` table, whole."""
    return airport_segmentation_job(spark, data_dir)


def projected_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four report columns of the stored flight sample."""
    store = ResultStore(spark, new_run_dir(spark, "results"))
    store.publish({"flights_sample": flights_sample(spark, data_dir)})
    return store.read("flights_sample").select("AIRLINE_NAME", "ARRIVAL_DELAY", "SEASON", "MONTH")


def load_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, row count and stored column names of each loaded result table."""
    tables = load_tables(built_store(spark, data_dir))
    out = None
    for name, df in tables.items():
        row = df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            F.array(*[F.lit(c) for c in df.columns]).alias("columns"),
        )
        out = row if out is None else out.unionByName(row)
    return out


def _schema_ok(actual: StructType, table: str) -> bool:
    declared = declared_schema(table)
    return [(f.name, f.dataType) for f in actual.fields] == [(f.name, f.dataType) for f in declared.fields]


def validate_table(df: DataFrame, table: str) -> DataFrame:
    """Rows, rows sharing a key value, rows with a null key and the column check of one table."""
    keys = DECLARED_KEYS[table]
    ok = F.lit(_schema_ok(df.schema, table))
    if not keys:
        return df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
            F.lit(table).alias("table_name"), "rows", F.lit(0).cast("bigint").alias("duplicate_keys"),
            F.lit(0).cast("bigint").alias("null_keys"), ok.alias("columns_ok"))
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(~null_key & (F.col("_n") > 1), F.col("_n"))), F.lit(0)).cast("bigint")
        .alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(null_key, F.col("_n"))), F.lit(0)).cast("bigint").alias("null_keys"),
    ).select(F.lit(table).alias("table_name"), "rows", "duplicate_keys", "null_keys", ok.alias("columns_ok"))


def validate_result_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each committed table against its declared key and columns, changing nothing."""
    tables = built_store(spark, data_dir).tables()
    out = None
    for name in RESULT_TABLES:
        part = validate_table(tables[name], name)
        out = part if out is None else out.unionByName(part)
    return out
