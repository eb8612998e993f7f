"""Column profiles of tables whose values are all text, as CSV files give them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.workspace import cut_lineage

INTEGER = r"^[+-]?[0-9]+\z"
DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _plain_number(text: Column) -> Column:
    """One spelling per number: no plus sign, outer zeros or negative zero."""
    whole = F.regexp_replace(text, r"^[+-]?0*", "")
    digits = F.when(whole.contains("."), F.regexp_replace(whole, r"\.?0*\z", "")).otherwise(whole)
    sign = F.when(text.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    return F.when(digits == "", F.lit("0")).otherwise(F.concat(sign, digits))


def profile_columns(table: DataFrame) -> DataFrame:
    """(position, header, type, filled, distinct) of every column of a text table.

    Nulls and empty texts are not filled. A column is 'integer' or 'decimal'
    if all its filled values are, else 'text'; a column without any is 'text'.
    Distinct numbers are counted by value ('00' and '0' are one integer),
    texts exactly. Values are counted per column before they are shuffled, so
    a value that fills a column costs one row per task.
    """
    cells = F.array(
        *[
            F.struct(F.lit(n).alias("position"), F.col(f"`{c}`").alias("value"))
            for n, c in enumerate(table.columns, 1)
        ]
    )
    values = cut_lineage(
        table.select(F.inline(cells))
        .where(F.col("value") != "")
        .groupBy("position", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    found = values.groupBy("position").agg(
        F.when(F.every(F.col("value").rlike(INTEGER)), "integer")
        .when(F.every(F.col("value").rlike(DECIMAL)), "decimal")
        .otherwise("text")
        .alias("type"),
        F.sum("n").alias("filled"),
    )
    # One row per column of the table, so the broadcast is bounded.
    typed = values.join(F.broadcast(found.select("position", "type")), "position").select(
        "position",
        F.when(F.col("type") == "text", F.col("value"))
        .otherwise(_plain_number(F.col("value")))
        .alias("value"),
    )
    distinct = typed.distinct().groupBy("position").agg(F.count(F.lit(1)).alias("distinct"))
    headers = table.sparkSession.createDataFrame(
        list(enumerate(table.columns, 1)), "position int, header string"
    )
    return headers.join(found, "position", "left").join(distinct, "position", "left").select(
        "position",
        "header",
        F.coalesce("type", F.lit("text")).alias("type"),
        F.coalesce("filled", F.lit(0).cast("long")).alias("filled"),
        F.coalesce("distinct", F.lit(0).cast("long")).alias("distinct"),
    )
