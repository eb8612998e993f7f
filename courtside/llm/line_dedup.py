"""Removing runs of lines that the corpus has had before.

All documents' lines, in order of doc_id, form one long sequence. Its suffixes
are told apart by prefix doubling: a suffix is named after the first place
where its leading lines occur, and the names for twice as many lines come from
pairs of names. Suffixes that share a name for LINES lines form an interval of
the suffix array with a common prefix of at least that length. All but the
first of them start a repeated run; overlapping starts join into maximal runs.
Fewer lines are a repeated run too if they hold WORDS words, so a passage goes
however it is broken into lines.

Only suffixes whose name occurs twice stay in the next step, so the work
shrinks to the repeated part of the corpus. Names are found by partially
aggregated group-bys and attached by joins that stand a line held by a third
of all documents.

The first occurrence of a line always stays: whatever run leads to a removal,
the same line stands earlier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.columns import WORD, text_or_empty
from courtside.llm.prefix_sums import running_total
from courtside.operators.joins import attach_per_key
from courtside.workspace import cut_lineage

# A run counts as a repeat from so many lines or so many words.
LINES = 3
WORDS = 50


def _text_key() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256))


def _named(suffixes: DataFrame, by: list[str]) -> DataFrame:
    """Suffixes whose values of ``by`` occur more than once, named after the first of them."""
    names = (
        suffixes.groupBy(*by)
        .agg(F.min("place").alias("earliest"), F.max("place").alias("last"))
        .where("earliest < last")
        .drop("last")
    )
    return cut_lineage(
        attach_per_key(suffixes, names, by).select(
            "place", "end", "words", F.col("earliest").alias("name")
        )
    )


def _longer(suffixes: DataFrame, step: int) -> DataFrame:
    """Suffixes with ``words`` and ``next`` for ``step`` more lines than their names cover."""
    ahead = suffixes.select(
        (F.col("place") - step).alias("place"),
        "end",
        F.col("name").alias("next"),
        F.slice("words", -step, step).alias("more"),
    )
    return suffixes.join(ahead, ["place", "end"]).withColumn("words", F.concat("words", "more"))


def _holds(words: int) -> Column:
    return F.aggregate("words", F.lit(0), lambda n, w: n + w) >= words


def _later(suffixes: DataFrame, lines: int) -> DataFrame:
    """The places of all lines in the runs of ``lines`` lines that occur earlier."""
    return suffixes.where("place > name").select(
        F.explode(F.sequence("place", F.col("place") + lines - 1)).alias("place")
    )


def repeated_runs(docs: DataFrame, lines: int = LINES, words: int = WORDS) -> DataFrame:
    """The maximal runs of lines that later copies add: doc_id, text_key, first, last.

    A run has at least ``lines`` lines or at least ``words`` words.
    ``first`` and ``last`` are line numbers from 0. Lines without a word are
    skipped over: they neither break a run nor count. Rows with the same doc_id
    and text are one document.
    """
    sequences = (
        docs.select(
            "doc_id",
            _text_key().alias("text_key"),
            F.filter(
                F.transform(
                    F.split(text_or_empty(), "\n"),
                    lambda line, i: F.when(
                        line.rlike(r"[^\x20\x09-\x0D]"),
                        F.struct(
                            i.alias("number"),
                            F.unhex(F.md5(line)).alias("line"),
                            F.regexp_count(line, F.lit(WORD)).alias("words"),
                        ),
                    ),
                ),
                lambda line: line.isNotNull(),
            ).alias("lines"),
        )
        .where(F.size("lines") > 0)
        .dropDuplicates(["doc_id", "text_key"])
        .withColumn("n", F.size("lines").cast("long"))
    )
    laid_out = cut_lineage(
        running_total(sequences, [F.col("doc_id"), F.col("text_key")], "n", "end")
        .select("doc_id", "text_key", "end", "n", F.posexplode("lines").alias("k", "at"))
        .select(
            "doc_id",
            "text_key",
            "end",
            (F.col("end") - F.col("n") + F.col("k")).alias("place"),
            F.col("at.number").alias("number"),
            F.col("at.line").alias("line"),
            F.array("at.words").alias("words"),
        )
    )
    suffixes = _named(laid_out.select("place", "end", "line", "words"), ["line"])
    known = 1
    later = _later(suffixes if lines == 1 else suffixes.where(_holds(words)), 1)
    while known < lines:
        reach = min(2 * known, lines)
        for size in range(known + 1, reach):
            full = _longer(suffixes, size - known).where(_holds(words))
            later = later.union(_later(_named(full, ["name", "next"]), size))
        suffixes = _named(_longer(suffixes, reach - known), ["name", "next"])
        known = reach
        later = later.union(_later(suffixes if known == lines else suffixes.where(_holds(words)), known))
    removed = laid_out.drop("words").join(later.distinct(), "place")
    in_document = Window.partitionBy("doc_id", "text_key", "end").orderBy("place")
    return (
        removed.withColumn("run", F.col("place") - F.row_number().over(in_document))
        .groupBy("doc_id", "text_key", "end", "run")
        .agg(F.min("number").alias("first"), F.max("number").alias("last"))
        .drop("run", "end")
    )


def drop_repeated_lines(docs: DataFrame, lines: int = LINES, words: int = WORDS) -> DataFrame:
    """Every row's text without the runs of ``lines`` lines or ``words`` words seen before.

    Columns: doc_id, text, n_lines, n_removed, runs (array of first and last
    line numbers). A null text stays null. Runs may span lines without words,
    which go with them.
    """
    runs = repeated_runs(docs, lines, words).groupBy("doc_id", "text_key").agg(
        F.sort_array(F.collect_list(F.struct("first", "last"))).alias("runs")
    )
    # One key that is never null; rows without an id are told apart by text.
    key = F.concat_ws("/", F.hex("text_key"), F.col("doc_id").cast("string"))
    found = attach_per_key(
        docs.select("doc_id", "text", _text_key().alias("text_key")).withColumn("key", key),
        runs.select(key.alias("key"), "runs"),
        ["key"],
        how="left",
    )
    split = F.split("text", "\n")
    stays = F.filter(
        split,
        lambda _, i: ~F.exists("runs", lambda r: (r["first"] <= i) & (i <= r["last"])),
    )
    removed = F.aggregate("runs", F.lit(0), lambda n, r: n + r["last"] - r["first"] + 1)
    return found.select(
        "doc_id",
        F.when(F.col("runs").isNull(), F.col("text")).otherwise(F.array_join(stays, "\n")).alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(split)).alias("n_lines"),
        F.coalesce(removed, F.lit(0)).alias("n_removed"),
        F.coalesce("runs", F.array().cast("array<struct<first:int,last:int>>")).alias("runs"),
    )
