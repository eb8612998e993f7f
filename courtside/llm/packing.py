"""Packing tokenised documents into fixed-length training sequences.

Documents are tokenised where they are read. Only pieces that do not fill a
sequence by themselves need a choice, which follows the sum-of-squares rule:
among the open sequences, take the residual gap for which the squared counts
of open sequences per gap add up to the least afterwards. Keeping these counts
even keeps gaps of many lengths on offer, so few sequences stay half empty.

Each task packs the pieces dealt to it, longest first, in one pass over a
sorted stream. It holds the open sequences, never the documents.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.workspace import cut_lineage

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
# Pieces that one task packs: enough that its last open sequences hardly count.
PIECES_PER_TASK = 50_000
# Words whose ids a worker remembers; beyond this it starts anew.
CACHED_WORDS = 600_000
# Documents handed to Python at once; each batch is held on both sides.
DOCUMENTS_PER_BATCH = 1_000


class WordTokenizer:
    """Token ids of texts, looked up by word.

    Works for tokenizers that lower-case, drop white space and never merge
    across it. Every distinct word is encoded once by the tokenizer itself.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """Ids of each UTF-8 text as little-endian unsigned 32-bit integers."""
        words = [(text or b"").lower().split() for text in texts]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new = set().union(*words).difference(self.known)
        # Punctuation after an ASCII letter is always a token of its own, so
        # such a word's ids are those of its parts.
        ended = [w for w in new if w[-1] in b".,!" and w[-2:-1].isalpha()]
        parts = {part for w in ended for part in (w[:-1], w[-1:])}
        self._learn(new.difference(ended) | parts)
        for word in ended:
            self.known[word] = self.known[word[:-1]] + self.known[word[-1:]]
        return [b"".join(map(self.known.__getitem__, w)) for w in words]

    def _learn(self, words: set[bytes]) -> None:
        new = list(words.difference(self.known))
        if not new:
            return
        found = self.tokenizer.encode(
            [w.decode() for w in new], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(found.ids, "<u4").tobytes()
        # A word may have no id at all; the ids of the others are in order.
        ends = np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(new)), "right")
        start = 0
        for word, end in zip(new, (ends * 4).tolist(), strict=True):
            self.known[word] = ids[start:end]
            start = end


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def tokenise(
    docs: DataFrame,
    tokenizer: str,
    max_tokens: int = SEQUENCE_TOKENS,
    with_ids: bool = True,
) -> DataFrame:
    """The pieces of every document: doc_id, piece, start, length, ids_crc32, ids.

    A document is the ids of its text and one END_OF_TEXT; a null or empty
    text has only the latter. Documents over ``max_tokens`` are cut into
    pieces of that length, the last one shorter. ``ids`` holds little-endian
    unsigned 32-bit integers and can be left out.
    """
    end = np.array([END_OF_TEXT], "<u4").tobytes()
    width = 4 * max_tokens

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _tokenizer(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                rows = batch.slice(at, 64)
                out = []
                for doc_id, ids in zip(
                    rows.column(0).to_pylist(), words.encode(rows.column(1).to_pylist()), strict=True
                ):
                    ids += end
                    for n, start in enumerate(range(0, len(ids), width)):
                        piece = ids[start : start + width]
                        out.append(
                            (doc_id, n, start // 4, len(piece) // 4, zlib.crc32(piece), piece)
                        )
                columns = list(zip(*out, strict=True))[: 6 if with_ids else 5]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, _PIECE_TYPES, strict=False)],
                    names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: len(columns)],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        run, PIECE + (", ids binary" if with_ids else "")
    )


_PIECE_TYPES = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())


class OpenSequences:
    """Open sequences by the gap they have left, filled by the sum-of-squares rule."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes a piece of ``length``, and its offset there."""
        gaps = self.counts[length:]
        # Half the change of the sum when a gap g becomes g - length. A filled
        # sequence leaves the counts, so an exact fit only lowers the sum.
        change = np.where(gaps > 0, self.counts[: len(gaps)] - gaps + 1.0, np.inf)
        if gaps[0]:
            change[0] = 0.5 - gaps[0]
        gap = int(change.argmin()) + length
        if np.isfinite(change[gap - length]):
            sequence = self.by_gap[gap].pop()
            self.counts[gap] -= 1
        else:
            sequence, gap = self.opened, self.capacity
            self.opened += 1
        if gap > length:
            self.by_gap[gap - length].append(sequence)
            self.counts[gap - length] += 1
        return sequence, self.capacity - gap


def pack(
    pieces: DataFrame, max_tokens: int = SEQUENCE_TOKENS, per_task: int = PIECES_PER_TASK
) -> DataFrame:
    """``pieces`` with sequence_id and offset, as few sequences as the rule finds.

    Needs doc_id, piece and length (1 to ``max_tokens``); other columns are
    carried along. Every sequence is filled from offset 0 without gaps between
    its pieces. The sort makes a repeated task give the same sequences.
    """
    tasks = max(1, round(pieces.count() / per_task))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        open_sequences = OpenSequences(max_tokens)
        for batch in batches:
            placed = [open_sequences.place(n) for n in batch.column("length").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns,
                    pa.array([first + s for s, _ in placed], pa.int64()),
                    pa.array([o for _, o in placed], pa.int64()),
                ],
                names=[*batch.schema.names, "sequence_id", "offset"],
            )

    schema = ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes)
    return (
        pieces.repartition(tasks, F.xxhash64("doc_id", "piece", "start", "length"))
        .sortWithinPartitions(F.col("length").desc(), "doc_id", "piece")
        .mapInArrow(run, f"{schema}, sequence_id long, offset long")
    )


@contextmanager
def _rows_per_batch(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs run inside pass at most ``rows`` rows at once to Python."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    max_tokens: int = SEQUENCE_TOKENS,
    with_ids: bool = True,
) -> DataFrame:
    """Every document's pieces with their place in the packed sequences.

    The pieces are stored once, so that counting them and packing them does
    not tokenise twice. Only their lengths are sorted and passed to the packing
    tasks; the ids join the result. An empty table gives no rows.
    """
    with _rows_per_batch(docs.sparkSession, DOCUMENTS_PER_BATCH):
        pieces = cut_lineage(tokenise(docs, tokenizer, max_tokens, with_ids))
    if not with_ids:
        return pack(pieces, max_tokens)
    # Row numbers of stored rows stay the same however often they are read;
    # doc_id and piece may repeat.
    numbered = pieces.withColumn("_row", F.monotonically_increasing_id())
    packed = pack(numbered.drop("ids"), max_tokens)
    return packed.join(numbered.select("_row", "ids"), "_row").select(
        *pieces.columns, "sequence_id", "offset"
    )
