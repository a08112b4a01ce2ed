"""Typing delivered flight CSV files, given as one row per physical line.

Each file's line 1 is its header, and columns bind by header name in any
case and any order; a column a file lacks is null.  Parsing is plain Spark
column expressions: the header of each file is split once, the position of
every flight column in it is looked up once per file, and each data line is
split and its fields picked by those positions.  A line that cannot become a
flight row is quarantined with the first reason that applies: ``blank``,
``field_count`` or ``bad_value``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.session import write_stage

# The flight columns a file may carry, with their types, in output order.
CSV_COLUMNS: dict[str, str] = {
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
# Field texts that mean a missing value; numbers are compared after trimming blanks, texts as they are.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "NaN")
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_TEXT, _FIELDS, _HEADER, _N_HEADER = "_TEXT", "_FIELDS", "_HEADER", "_N_HEADER"
_POSITIONS, _TEXTS = "_POSITIONS", "_TEXTS"
_KINDS = tuple(CSV_COLUMNS.values())


def read_lines(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """The lines of the CSV files at ``path`` as ``FILE_NAME``, ``LINE_NUMBER`` and ``LINE``.

    Spark reads large files in blocks, so each line first gets its place within
    its block, which is written to ``folder``; the lines of earlier blocks,
    counted once per block, then turn it into a line number.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    read = text.select(
        F.col("_metadata.file_path").alias("FILE_NAME"), F.col("_metadata.file_block_start").alias("_BLOCK"),
        F.monotonically_increasing_id().alias("_PLACE"), F.col("value").alias("LINE"),
    )
    placed = write_stage(read, f"{folder}/placed-lines")
    blocks = placed.groupBy("FILE_NAME", "_BLOCK").agg(F.min("_PLACE").alias("_FIRST"), F.count("*").alias("_N"))
    earlier = Window.partitionBy("FILE_NAME").orderBy("_BLOCK").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.withColumn("_BEFORE", F.coalesce(F.sum("_N").over(earlier), F.lit(0))).drop("_N")
    number = F.col("_BEFORE") + F.col("_PLACE") - F.col("_FIRST") + 1
    return placed.join(starts, ["FILE_NAME", "_BLOCK"]).select("FILE_NAME", number.alias("LINE_NUMBER"), "LINE")


def line_text(line: Column, line_number: Column) -> Column:
    """The line without one trailing carriage return, and without a byte-order mark on line 1."""
    text = F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)
    bom = (line_number == 1) & text.startswith("\ufeff")
    return F.when(bom, text.substr(F.lit(2), F.length(text))).otherwise(text)


def unquote(field: Column) -> Column:
    """Remove one pair of surrounding double quotes."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    return F.when(quoted, field.substr(F.lit(2), F.length(field) - 2)).otherwise(field)


def split_fields(text: Column) -> Column:
    return F.split(text, ",", -1)


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header's field count and the 1-based position of each flight column (0 if absent).

    Header fields are exploded to one row each and folded back per file, so
    each field is normalised once; the result has one small row per file.
    """
    headers = lines.where(F.col("LINE_NUMBER") == 1).select(
        "FILE_NAME", split_fields(line_text(F.col("LINE"), F.col("LINE_NUMBER"))).alias(_HEADER)
    )
    fields = headers.select("FILE_NAME", F.posexplode(_HEADER).alias("_pos", "_name")).withColumn(
        "_name", F.upper(unquote(F.col("_name"))))
    per_file = fields.groupBy("FILE_NAME").agg(
        F.count(F.lit(1)).cast("int").alias(_N_HEADER),
        *[F.min(F.when(F.col("_name") == c, F.col("_pos") + 1)).alias(f"_P{i}") for i, c in enumerate(CSV_COLUMNS)],
    )
    positions = F.array(*[F.coalesce(F.col(f"_P{i}"), F.lit(0)).cast("int") for i in range(len(CSV_COLUMNS))])
    return per_file.select("FILE_NAME", _N_HEADER, positions.alias(_POSITIONS))


def header_map(lines: DataFrame) -> DataFrame:
    """Each file's header fields, their positions and the flight column each binds to (or null)."""
    headers = lines.where(F.col("LINE_NUMBER") == 1).select(
        "FILE_NAME", split_fields(line_text(F.col("LINE"), F.col("LINE_NUMBER"))).alias(_HEADER)
    )
    fields = headers.select("FILE_NAME", F.posexplode(_HEADER).alias("_pos", "header"))
    known = F.array(*[F.lit(c) for c in CSV_COLUMNS])
    upper = F.upper("header")
    return fields.select(
        "FILE_NAME",
        (F.col("_pos") + 1).cast("int").alias("position"),
        "header",
        F.when(F.array_contains(known, upper), upper).alias("column"),
    )


def _trimmed(raw: Column) -> Column:
    return F.trim(unquote(F.trim(raw)))


def _is_missing(trimmed: Column) -> Column:
    return trimmed.isin(*MISSING_TOKENS)


def field_texts(joined: DataFrame) -> DataFrame:
    """Pick every flight column's field by its header position, once per line, as one array.

    Number fields are trimmed and unquoted; text fields are only unquoted.
    Array functions keep the per-line work one compact expression however
    many columns a file carries.
    """
    fields = F.col(_FIELDS)
    picked = F.transform(F.col(_POSITIONS), lambda p: F.when(p > 0, F.try_element_at(fields, p)))
    kinds = F.array(*[F.lit(k) for k in _KINDS])
    texts = F.transform(
        F.arrays_zip(picked.alias("raw"), kinds.alias("kind")),
        lambda x: F.when(x["kind"] == "string", unquote(x["raw"])).otherwise(_trimmed(x["raw"])),
    )
    return joined.withColumn(_TEXTS, texts)


def _values_ok() -> Column:
    """True when every number field is absent, a missing token, or a number of its column's kind."""
    kinds = F.array(*[F.lit(k) for k in _KINDS])

    def ok(x):
        t, kind = x["text"], x["kind"]
        whole = t.rlike(INTEGER_PATTERN) & t.try_cast("bigint").isNotNull()
        real = t.rlike(NUMBER_PATTERN) & t.try_cast("double").isNotNull()
        return (kind == "string") | t.isNull() | _is_missing(t) | \
            F.when(kind == "bigint", whole).otherwise(real)

    return F.forall(F.arrays_zip(F.col(_TEXTS).alias("text"), kinds.alias("kind")), ok)


def typed_value(column: str) -> Column:
    """The typed value of a flight column from its field text; missing tokens give null."""
    dtype = CSV_COLUMNS[column]
    t = F.col(_TEXTS)[list(CSV_COLUMNS).index(column)]
    if dtype == "string":
        return F.when(~_is_missing(t), t).cast("string")
    return F.when(~_is_missing(t), t.try_cast(dtype)).cast(dtype)


def classified_lines(lines: DataFrame) -> DataFrame:
    """Every non-header line with its field texts and its ``REASON`` (null if it is a good line).

    The steps are separate projections, so each field is split, picked and
    trimmed once per line and every check reads those stored texts.
    """
    headers = file_headers(lines)
    body = lines.where(F.col("LINE_NUMBER") != 1).select(
        "FILE_NAME", "LINE_NUMBER", "LINE", line_text(F.col("LINE"), F.col("LINE_NUMBER")).alias(_TEXT)
    )
    joined = body.join(headers, "FILE_NAME", "left").withColumn(_FIELDS, split_fields(F.col(_TEXT)))
    checked = field_texts(joined).withColumn("_VALUES_OK", _values_ok())
    reason = (
        F.when(F.col(_TEXT) == "", F.lit("blank"))
        .when(F.col(_N_HEADER).isNull() | (F.size(_FIELDS) != F.col(_N_HEADER)), F.lit("field_count"))
        .when(~F.col("_VALUES_OK"), F.lit("bad_value"))
    )
    return checked.withColumn("REASON", reason)


def typed_rows(classified: DataFrame) -> DataFrame:
    """The good lines as typed flight rows keyed by file and line number."""
    good = classified.where(F.col("REASON").isNull())
    return good.select("FILE_NAME", F.col("LINE_NUMBER").cast("bigint").alias("LINE_NUMBER"),
                       *[typed_value(c).alias(c) for c in CSV_COLUMNS])


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """The rejected lines, text unchanged, with their reason."""
    bad = classified.where(F.col("REASON").isNotNull())
    return bad.select("FILE_NAME", F.col("LINE_NUMBER").cast("bigint").alias("LINE_NUMBER"), "LINE", "REASON")


def _sql_unquote(expr: str) -> str:
    return f"regexp_replace({expr}, '^\"(.*)\"$', '\\1')"


def _sql_trimmed(expr: str) -> str:
    return f"trim({_sql_unquote(f'trim({expr})')})"


def _sql_missing(expr: str) -> str:
    tokens = ", ".join(f"'{t}'" for t in MISSING_TOKENS)
    return f"({expr} IN ({tokens}))"


def _sql_columns() -> tuple[str, str]:
    """DuckDB expressions for the typed columns and for the all-values-valid test."""
    typed, checks = [], []
    for c, dtype in CSV_COLUMNS.items():
        raw = f"CASE WHEN i_{c} > 0 THEN fields[i_{c}] END"
        if dtype == "string":
            text = _sql_unquote(raw)
            typed.append(f"CASE WHEN NOT {_sql_missing(text)} THEN {text} END AS {c}")
            continue
        sql_type = "BIGINT" if dtype == "bigint" else "DOUBLE"
        t = _sql_trimmed(raw)
        pattern = INTEGER_PATTERN if dtype == "bigint" else NUMBER_PATTERN
        typed.append(f"CASE WHEN NOT {_sql_missing(t)} THEN TRY_CAST({t} AS {sql_type}) END AS {c}")
        checks.append(f"({raw} IS NULL OR {_sql_missing(t)} OR (regexp_matches({t}, '{pattern}') "
                      f"AND TRY_CAST({t} AS {sql_type}) IS NOT NULL))")
    return ",\n       ".join(typed), " AND ".join(checks)


def _sql_classified() -> str:
    positions = ",\n         ".join(
        f"coalesce(list_position(list_transform(h, lambda x: upper({_sql_unquote('x')})), '{c}'), 0) AS i_{c}"
        for c in CSV_COLUMNS
    )
    _, checks = _sql_columns()
    return f"""
norm AS (
  SELECT FILE_NAME, LINE_NUMBER, LINE,
         CASE WHEN LINE_NUMBER = 1 THEN regexp_replace(regexp_replace(LINE, '\\r$', ''), '^\\x{{FEFF}}', '')
              ELSE regexp_replace(LINE, '\\r$', '') END AS txt
  FROM flight_csv_lines
),
headers AS (
  SELECT FILE_NAME, len(h) AS n_header,
         {positions}
  FROM (SELECT FILE_NAME, string_split(txt, ',') AS h FROM norm WHERE LINE_NUMBER = 1)
),
classified AS (
  SELECT b.FILE_NAME, b.LINE_NUMBER, b.LINE, b.txt, string_split(b.txt, ',') AS fields, hd.*  EXCLUDE (FILE_NAME)
  FROM norm b LEFT JOIN headers hd ON b.FILE_NAME = hd.FILE_NAME
  WHERE b.LINE_NUMBER <> 1
),
reasoned AS (
  SELECT *, CASE WHEN txt = '' THEN 'blank'
                 WHEN n_header IS NULL OR len(fields) <> n_header THEN 'field_count'
                 WHEN NOT ({checks}) THEN 'bad_value' END AS REASON
  FROM classified
)"""


def _ingest_sql() -> str:
    typed, _ = _sql_columns()
    return ("WITH " + _sql_classified().strip() + f"""
SELECT FILE_NAME, CAST(LINE_NUMBER AS BIGINT) AS LINE_NUMBER,
       {typed}
FROM reasoned WHERE REASON IS NULL
""")


# The same typing rules in DuckDB SQL over a view named flight_csv_lines.
INGEST_FLIGHT_CSV_SQL = _ingest_sql()

QUARANTINE_FLIGHT_CSV_SQL = "WITH " + _sql_classified().strip() + """
SELECT FILE_NAME, CAST(LINE_NUMBER AS BIGINT) AS LINE_NUMBER, LINE, REASON
FROM reasoned WHERE REASON IS NOT NULL
"""

_KNOWN = ", ".join(f"'{c}'" for c in CSV_COLUMNS)
CSV_HEADER_MAP_SQL = f"""
WITH h AS (
  SELECT FILE_NAME,
         string_split(regexp_replace(regexp_replace(LINE, '\\r$', ''), '^\\x{{FEFF}}', ''), ',') AS fields
  FROM flight_csv_lines WHERE LINE_NUMBER = 1
)
SELECT FILE_NAME, CAST(pos AS INTEGER) AS position, fields[pos] AS header,
       CASE WHEN upper(fields[pos]) IN ({_KNOWN}) THEN upper(fields[pos]) END
         AS "column"
FROM h, range(1, len(fields) + 1) AS r(pos)
"""
