"""Box-score tables as headed CSV in the project's dialect.

The dialect: UTF-8, comma-separated, a header line of the project's column
labels (see ``courtside.schema``), fields holding a comma, quote or line
break quoted with embedded quotes doubled, null as an empty field, and no
trimming of leading or trailing spaces.

Files are read with a fixed schema: every column is read as text and typed
afterwards, so a non-integer in an integer column gives null (not a failed
job) and '+10' reads as 10. Because quoted fields may hold line breaks, the
reader uses ``multiLine``; files are still read in parallel, one task per
file, and a written table is many part files.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.functions.cells import parse_int, parse_long
from courtside.schema import SCHEMAS

_DIALECT = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _labelled_columns(table: str, headers: Mapping[str, str] | None) -> list[tuple]:
    """Name, type and CSV label of every column of ``table``."""
    other = headers or {}
    if unknown := other.keys() - {name for name, _t, _h in SCHEMAS[table]}:
        raise ValueError(f"{table} has no columns {sorted(unknown)}")
    return [(name, dtype, other.get(name, label)) for name, dtype, label in SCHEMAS[table]]


def write_box_score_csv(
    df: DataFrame,
    table: str,
    path: str,
    min_files: int | None = None,
    headers: Mapping[str, str] | None = None,
) -> None:
    """Write ``df`` (one of games, player_stats, team_stats) as headed CSV,
    replacing earlier output at ``path``.

    ``headers`` gives columns another label than the project's, by column name.

    Files are read back one task per file (line breaks may sit inside
    quoted fields), so an input with fewer splits than ``min_files``
    (default: the session's parallelism) is first spread round-robin; large
    inputs already write one file per split and are not reshuffled.
    """
    columns = _labelled_columns(table, headers)
    wanted = min_files or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < wanted:
        df = df.repartition(wanted)
    labelled = df.select(*[F.col(name).alias(header) for name, _t, header in columns])
    labelled.write.mode("overwrite").options(**_DIALECT).csv(path)


# Marks a quoted empty field ("") while reading, so that it reads back as ''
# and only an unquoted empty field reads as null.
_QUOTED_EMPTY = "\u0000"


def read_box_score_csv(
    spark: SparkSession, table: str, path: str, headers: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a headed CSV table back into its typed schema.

    The reader gets a fixed schema of text columns named by the project's
    header labels and checks every file's header line against it, so a file
    with other or reordered columns fails instead of shifting values. The
    labels are then mapped to the English column names and the values typed.
    An empty field is null and a quoted empty field ("") is ''. ``headers``
    is what the table was written with.
    """
    columns = _labelled_columns(table, headers)
    by_label = T.StructType([T.StructField(label, T.StringType(), True) for _n, _t, label in columns])
    raw = (
        spark.read.options(**_DIALECT)
        .options(multiLine="true", mode="PERMISSIVE", emptyValue=_QUOTED_EMPTY, enforceSchema="false")
        .schema(by_label)
        .csv(path)
    )
    typed = []
    for name, dtype, label in columns:
        value = raw[f"`{label}`"]
        text = F.when(value == _QUOTED_EMPTY, F.lit("")).otherwise(value)
        if isinstance(dtype, T.IntegerType):
            typed.append(parse_int(text).alias(name))
        elif isinstance(dtype, T.LongType):
            typed.append(parse_long(text).alias(name))
        else:
            typed.append(text.alias(name))
    return raw.select(*typed)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV table with its own labels and every value as text."""
    return spark.read.options(**_DIALECT).options(multiLine="true").csv(path)


def read_box_score_csv_inferred(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read a headed CSV table letting Spark infer the column types.

    This is how the exports were first analysed; the inferred types depend
    on the data (a column of 'mm:ss' minutes can become a timestamp, '00'
    jerseys become 0), so ``read_box_score_csv`` with its fixed schema is
    the default. Columns are renamed to the English names by position.
    """
    columns = SCHEMAS[table]
    raw = (
        spark.read.options(**_DIALECT)
        .options(multiLine="true", inferSchema="true", emptyValue=_QUOTED_EMPTY)
        .csv(path)
    )
    named = raw.toDF(*[name for name, _t, _h in columns])
    return named.select(
        *[
            F.when(F.col(c) == _QUOTED_EMPTY, F.lit("")).otherwise(F.col(c)).alias(c)
            if kind == "string"
            else F.col(c)
            for c, kind in named.dtypes
        ]
    )


def read_box_score_csv_by_value(
    spark: SparkSession, table: str, path: str, headers: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a headed CSV table by its labels, with number types inferred from the values.

    Columns may stand in any order and others beside them. Only columns that hold
    numbers are inferred: names, jerseys and times stay the text that was written,
    even where every value looks like a number or a date. A number column without
    any value, or with other text in it, gives integers, null where there is none.
    ``headers`` is what the table was written with.
    """
    options = spark.read.options(**_DIALECT).options(multiLine="true", emptyValue=_QUOTED_EMPTY)
    inferred = dict(options.option("inferSchema", "true").csv(path).dtypes)
    raw = options.option("inferSchema", "false").csv(path)
    columns = []
    for name, dtype, label in _labelled_columns(table, headers):
        value = raw["`" + label.replace("`", "``") + "`"]
        text = F.when(value == _QUOTED_EMPTY, F.lit("")).otherwise(value)
        if not isinstance(dtype, (T.IntegerType, T.LongType)):
            columns.append(text.alias(name))
        elif inferred[label] in ("int", "bigint"):
            columns.append(text.try_cast(inferred[label]).alias(name))
        else:
            parse = parse_long if isinstance(dtype, T.LongType) else parse_int
            columns.append(parse(text).alias(name))
    return raw.select(*columns)
