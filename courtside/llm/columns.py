"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, lengthened until no column of ``df`` has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted


def text_or_empty(text: str = "text") -> Column:
    return F.coalesce(F.col(text), F.lit(""))


def same(left: Column, right: Column) -> Column:
    return left.eqNullSafe(right)


def labelled_sample(labelled: DataFrame, sample: int, longest: int) -> list[tuple[str, int]]:
    """Text and quality (0 or 1) of about ``sample`` labelled rows, never more.

    Rows are drawn by a hash of doc_id, before their texts are read. Empty
    texts, null ones and those of over ``longest`` characters are left out.
    """
    usable = labelled.where(F.col("quality").isin(0, 1))
    share = min(1.0, 1.2 * sample / max(1, usable.select("doc_id").count()))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20))
    rows = (
        usable.where(drawn & F.length("text").between(1, longest))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "text")
        .limit(sample)
    )
    return [(r.text, int(r.quality)) for r in rows.select("text", "quality").collect()]
