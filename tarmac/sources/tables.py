"""Readers for the three input tables: flights, airlines and airports.

Inputs arrive as Parquet (one folder or file per table).  Column names are
upper-cased on read so that no job depends on the case a source delivers, and
every column a job relies on is cast to its declared type by name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarmac.functions.columns import nan_to_null

# Declared types of the flight columns the jobs use; other columns pass through.
FLIGHT_TYPES = {
    "FLIGHT_ID": "bigint",
    "YEAR": "bigint",
    "MONTH": "bigint",
    "DAY": "bigint",
    "DAY_OF_WEEK": "bigint",
    "AIRLINE": "string",
    "FLIGHT_NUMBER": "bigint",
    "TAIL_NUMBER": "string",
    "ORIGIN_AIRPORT": "string",
    "DESTINATION_AIRPORT": "string",
    "DEPARTURE_DELAY": "double",
    "ARRIVAL_DELAY": "double",
    "DISTANCE": "bigint",
    "DIVERTED": "bigint",
    "CANCELLED": "bigint",
}
AIRLINE_TYPES = {"IATA_CODE": "string", "AIRLINE": "string"}
AIRPORT_TYPES = {
    "IATA_CODE": "string",
    "AIRPORT": "string",
    "LATITUDE": "double",
    "LONGITUDE": "double",
}
DOUBLE_FLIGHT_COLUMNS = ("DEPARTURE_DELAY", "ARRIVAL_DELAY")

# A per-record key from the record's file name and its row index in that file.  It
# tells exact re-deliveries of a record apart without a shuffle, for draws that
# need not be repeatable over other files.
ROW_KEY = "_ROW_KEY"


def uppercase_columns(df: DataFrame) -> DataFrame:
    """Upper-case every column name, leaving the values alone."""
    return df.toDF(*[c.upper() for c in df.columns])


def conform(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Upper-case names, then cast each known column to its declared type by name.

    Known columns that the source lacks are added as typed nulls, so that
    optional columns such as DAY_OF_WEEK or DISTANCE never break a job.
    """
    df = uppercase_columns(df)
    present = set(df.columns)
    casts = {}
    for name, dtype in types.items():
        if name in present:
            if dict(df.dtypes)[name] != dtype:
                casts[name] = F.col(name).cast(dtype)
        else:
            casts[name] = F.lit(None).cast(dtype)
    for name in DOUBLE_FLIGHT_COLUMNS + ("LATITUDE", "LONGITUDE"):
        if name in types:
            casts[name] = nan_to_null(casts.get(name, F.col(name)))
    return df.withColumns(casts) if casts else df


# Field texts a delivered CSV uses for a missing value.
CSV_MISSING_TOKENS = ("", "NA", "N/A", "NULL", "NaN")


def _csv_field(name: str, dtype: str) -> Column:
    """A field text as its column's type: texts as written, numbers trimmed; missing and malformed ones null."""
    field = F.col(f"`{name}`")
    text = field if dtype == "string" else F.trim(field)
    return F.when(~text.isin(*CSV_MISSING_TOKENS), text).try_cast(dtype).alias(name)


def read_csv_table(spark: SparkSession, path: str, types: dict[str, str]) -> DataFrame:
    """Read headered UTF-8 CSV files and conform them like a Parquet input.

    Each file's own header names its columns, so files may differ in column
    order, case and number of columns: files that share a header are read
    together and the groups joined by name.  Every field is read as text first,
    so no inference turns ``01`` into 1 or a column holding ``NA`` into text.  A
    value that doesn't fit its column's type becomes null.
    """
    # Lines of one block are read in order, so the lowest id in a file's first block is its header.
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"))
    headers = lines.where("block = 0").groupBy("file").agg(F.min_by("value", "place").alias("header"))
    groups = headers.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).collect()
    out = None
    for group in groups:
        raw = spark.read.csv(group["files"], header=True, inferSchema=False, encoding="UTF-8", escape='"')
        part = conform(raw.select(*[_csv_field(c, types.get(c.upper(), "string")) for c in raw.columns]), types)
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    if out is None:
        return spark.createDataFrame([], ", ".join(f"{name} {dtype}" for name, dtype in types.items()))
    return out


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str, **options: str) -> DataFrame:
    """The Parquet table at ``path``, or no rows while nothing was written there."""
    try:
        return spark.read.options(**options).schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def with_row_key(df: DataFrame) -> DataFrame:
    """Add ``ROW_KEY`` from the Parquet file name and row index of each record.

    ``df`` must be a Parquet table as read, since later steps lose the metadata.
    """
    name = F.substring_index(F.col("_metadata.file_path"), "/", -1)
    return df.withColumn(ROW_KEY, F.xxhash64(name, F.col("_metadata.row_index")))


def read_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flight records, conformed."""
    return conform(read_table(spark, data_dir, "flights"), FLIGHT_TYPES)


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered CSV lines."""
    return read_table(spark, data_dir, "flight_csv_lines")


def read_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(read_table(spark, data_dir, "airlines"), AIRLINE_TYPES)


def read_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(read_table(spark, data_dir, "airports"), AIRPORT_TYPES)


@dataclass(frozen=True)
class Inputs:
    flights: DataFrame
    airlines: DataFrame
    airports: DataFrame


def read_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """The three conformed inputs of a build, read lazily from ``data_dir``."""
    return Inputs(
        read_flights(spark, data_dir),
        read_airlines(spark, data_dir),
        read_airports(spark, data_dir),
    )
