"""License notices in documents, found by MinHash over overlapping text windows.

Documents and templates become hashed shingles of five words. Only shingles
that some template has can add to a match, so the others are dropped by a
broadcast join right after the scan; the table of template shingles depends on
the templates alone.

Templates are handled in classes by size: class c holds those of up to 2**c
shingles and uses windows of 2**(c + 1) shingles that start every 2**c, so each
copy of a template lies inside some window whole. A window is compared with
the templates of its class by MinHash bands of one minimum each. With 32 bands
a window that shares a fraction s of its shingles with a template retrieves it
with probability 1 - (1 - s)**32: 0.9999 even at s = 0.25, when three quarters
of the window's template shingles belong to other notices. Then the share of
the template's shingles that the window really has decides.

Versions of a license differ by a word or two. So every number in a template
must be found as well, and a match is dropped when another license's template
matches all of its shingles and more.

Source files often state a license by an SPDX tag alone, ``SPDX-License-Identifier:
MIT``, too short for shingles. These tags have a fixed form and are read as such.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.llm.columns import text_or_empty
from courtside.llm.license_templates import NOTICES
from courtside.workspace import cut_lineage

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
BANDS = 32


def _runs(df: DataFrame) -> DataFrame:
    """``df`` with its texts' ``words`` and ``shingles``, hashes of all runs of five words.

    Words are lower-cased runs of letters and digits.
    """
    words = F.filter(F.split(F.lower(text_or_empty()), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    # The explode computes the words once; inlined into the next step, they
    # would be computed again for every run.
    return (
        df.withColumn("words", F.explode(F.array(words)))
        .where(F.size("words") >= SHINGLE_WORDS)
        .withColumn(
            "shingles",
            F.transform(
                F.sequence(F.lit(1), F.size("words") - SHINGLE_WORDS + 1),
                lambda i: F.xxhash64(F.slice("words", i, SHINGLE_WORDS)),
            ),
        )
    )


def _minima(shingles: Column) -> Column:
    return F.transform(
        F.sequence(F.lit(1), F.lit(BANDS)),
        lambda band: F.array_min(F.transform(shingles, lambda s: F.xxhash64(band, s))),
    )


def template_table(spark: SparkSession, notices: Mapping[str, Sequence[str]]) -> DataFrame:
    """One row per template: license, template (a number), wanted (its shingles), needed, class.

    ``needed`` has, for every number in the text, the shingles that contain it.
    """
    rows = [
        (name, number, text)
        for number, (name, text) in enumerate((n, t) for n, texts in notices.items() for t in texts)
    ]
    table = _runs(spark.createDataFrame(rows, "license string, template int, text string"))
    return table.select(
        "license",
        "template",
        F.array_distinct("shingles").alias("wanted"),
        F.transform(
            F.filter(F.sequence(F.lit(1), F.size("words")), lambda i: F.get("words", i - 1).rlike("^[0-9]+$")),
            lambda i: F.slice(
                "shingles",
                F.greatest(i - SHINGLE_WORDS + 1, F.lit(1)),
                F.least(i, F.lit(SHINGLE_WORDS)),
            ),
        ).alias("needed"),
        F.ceil(F.log2(F.size("shingles").cast("double"))).cast("int").alias("class"),
    )


_TAG = r"SPDX-License-Identifier:"
_ID = r"[A-Za-z0-9][A-Za-z0-9.+-]*"
# What a tag may say where it names no license.
_NO_LICENSE = ("none", "noassertion")


def _word_count(text: Column) -> Column:
    return F.size(F.filter(F.split(text, r"[^\p{L}\p{N}]+"), lambda w: w != ""))


def tagged_licenses(docs: DataFrame, names: Sequence[str]) -> DataFrame:
    """doc_id, license, containment (1), first and last (words) of every SPDX tag.

    Each license of a tag like ``(MIT OR GPL-3.0-or-later)`` is given, without what
    follows WITH, without ``-only``, ``-or-later`` or ``+``, and spelled as in
    ``names`` if it is there in any case.
    """
    known = F.create_map(*(F.lit(text) for name in names for text in (name.lower(), name)))
    part, row = F.col("part"), Window.partitionBy("row").orderBy("pos")
    tag = F.regexp_extract(part, rf"(?i)^{_TAG}[ \t(]*{_ID}(?:[ \t()]+(?:AND|OR|WITH)[ \t(]+{_ID})*", 0)
    listed = F.regexp_replace(F.substr("tag", F.lit(len(_TAG) + 1)), rf"(?i)[ \t)]WITH[ \t(]+{_ID}", "")
    name = F.regexp_replace("name", r"(?i)(\+|-only|-or-later)$", "")
    return (
        docs.select("doc_id", text_or_empty().alias("text"), F.monotonically_increasing_id().alias("row"))
        .where(F.col("text").rlike(f"(?i){_TAG}"))
        # Each part but the first begins with a tag.
        .select("doc_id", "row", F.posexplode(F.split("text", rf"(?i)(?<![\p{{L}}\p{{N}}])(?={_TAG})")).alias("pos", "part"))
        .withColumn("first", F.coalesce(F.sum(_word_count(part)).over(row.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .select("doc_id", F.col("first").cast("int"), tag.alias("tag"))
        .where("tag <> ''")
        .select(
            "doc_id",
            F.lit(1.0).alias("containment"),
            "first",
            (F.col("first") + _word_count(F.col("tag")) - 1).alias("last"),
            F.explode(F.regexp_extract_all(listed, F.lit(rf"({_ID})"))).alias("name"),
        )
        .where(~F.lower("name").isin("and", "or", *_NO_LICENSE))
        .select("doc_id", F.coalesce(F.try_element_at(known, F.lower(name)), name).alias("license"), "containment", "first", "last")
    )


def license_notices(
    docs: DataFrame, notices: Mapping[str, Sequence[str]] = NOTICES, least: float = CONTAINMENT
) -> DataFrame:
    """One row per document and license found in it.

    Columns: doc_id, license, containment (largest share of a template's
    shingles found in one window), first_word and last_word of that place,
    counted from 0. SPDX tags count with any license they name; other notices need
    a template of five words or more. Documents without a notice, null and empty texts have no row; rows that share a
    doc_id are reported together.
    """
    templates = cut_lineage(template_table(docs.sparkSession, notices))
    vocabulary = templates.select(F.explode("wanted").alias("shingle"), "class").distinct()
    hits = (
        _runs(docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")))
        .select(
            "doc_id",
            "row",
            F.posexplode("shingles").alias("place", "shingle"),
        )
        .join(F.broadcast(vocabulary), "shingle")
    )
    step = F.floor(F.col("place") / F.pow(F.lit(2), F.col("class")))
    windows = (
        hits.withColumn("window", F.explode(F.array(step - 1, step)))
        .groupBy("doc_id", "row", "class", "window")
        .agg(F.collect_set(F.struct("place", "shingle")).alias("found"))
        .withColumn("minima", _minima(F.col("found.shingle")))
    )
    banded = templates.select(
        "license", "template", "wanted", "needed", "class", F.posexplode(_minima(F.col("wanted"))).alias("band", "least")
    )
    retrieved = (
        windows.select("*", F.posexplode("minima").alias("band", "least"))
        .join(F.broadcast(banded), ["class", "band", "least"])
        .dropDuplicates(["row", "class", "window", "template"])
    )
    matched = F.filter("found", lambda f: F.array_contains("wanted", f["shingle"]))
    share = F.size(F.array_distinct(F.col("matched.shingle"))) / F.size("wanted")
    complete = F.forall("needed", lambda n: F.arrays_overlap(n, F.col("matched.shingle")))
    order = F.struct("containment", -F.col("first"), -F.col("last"))
    by_template = (
        retrieved.withColumn("matched", matched)
        .withColumn("containment", share)
        .where((F.col("containment") >= least) & complete)
        .select(
            "doc_id",
            "license",
            "template",
            "containment",
            F.array_min("matched.place").alias("first"),
            (F.array_max("matched.place") + SHINGLE_WORDS - 1).alias("last"),
            F.array_distinct("matched.shingle").alias("shingles"),
        )
        .groupBy("doc_id", "license", "template")
        .agg(F.max_by(F.struct("license", "containment", "first", "last", "shingles"), order).alias("match"))
    )

    def explained(one: Column) -> Column:
        return F.exists(
            "matches",
            lambda other: (other["license"] != one["license"])
            & (F.size(other["shingles"]) > F.size(one["shingles"]))
            & (F.size(F.array_except(one["shingles"], other["shingles"])) == 0),
        )

    return (
        by_template.groupBy("doc_id")
        .agg(F.collect_list("match").alias("matches"))
        .select("doc_id", F.explode(F.filter("matches", lambda one: ~explained(one))).alias("match"))
        .select("doc_id", "match.license", "match.containment", "match.first", "match.last")
        .unionByName(tagged_licenses(docs, list(notices)))
        .groupBy("doc_id", "license")
        .agg(F.max_by(F.struct("containment", "first", "last"), order).alias("at"))
        .select(
            "doc_id",
            "license",
            F.col("at.containment").alias("containment"),
            F.col("at.first").alias("first_word"),
            F.col("at.last").alias("last_word"),
        )
    )
