"""Text quality from how well dictionaries of good and of bad text compress it.

Two zstandard dictionaries are built, one from texts labelled good and one
from texts labelled bad. Text compresses better with the dictionary it
resembles, so the difference of the two compressed sizes, divided by the
larger, tells which side it is on. A logistic curve fitted on labelled texts
that neither dictionary has seen turns it into a probability. Next to the
difference the curve sees the sizes per byte, with and without a dictionary:
repeated text shrinks to little under any dictionary, which the difference
alone can't show.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from courtside.llm.columns import free_name, labelled_sample

# Labelled texts used for fitting, at most; half build the dictionaries.
LABELLED = 8_000
# Longest text in that sample, in characters, so that its size is bounded.
LONGEST = 20_000
DICTIONARY_BYTES = 65_536
LEVEL = 3
# Texts are compressed in blocks: over a long text, what came before would
# otherwise replace the dictionary.
BLOCK = 2_048
# Score from which a text counts as good.
GOOD = 0.3


def _blocks(text: str | None) -> list[bytes]:
    data = (text or "").encode()
    return [data[i : i + BLOCK] for i in range(0, len(data), BLOCK)] or [b""]


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the curve's intercept and slopes; pickled to the tasks."""

    good: bytes
    bad: bytes
    curve: tuple[float, ...]

    def features(self, texts: list[str | None]) -> np.ndarray:
        plain = {"level": LEVEL, "write_content_size": False}
        compressors = [
            zstandard.ZstdCompressor(
                dict_data=zstandard.ZstdCompressionDict(d), write_dict_id=False, **plain
            )
            if d
            else zstandard.ZstdCompressor(**plain)
            for d in (self.good, self.bad, b"")
        ]
        rows = np.zeros((len(texts), 5))
        for row, text in zip(rows, texts, strict=True):
            blocks = _blocks(text)
            good, bad, alone = (sum(len(c.compress(b)) for b in blocks) for c in compressors)
            size = max(1, sum(map(len, blocks)))
            row[:] = (
                (bad - good) / max(bad, good),
                min(good / size, 2.0),
                min(bad / size, 2.0),
                min(alone / size, 2.0),
                np.log1p(size),
            )
        return rows

    def scores(self, texts: list[str | None]) -> np.ndarray:
        line = self.curve[0] + self.features(texts) @ np.array(self.curve[1:])
        return 1 / (1 + np.exp(-np.clip(line, -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Intercept and slopes by Newton's method with a slight ridge."""
    mean, spread = x.mean(0), x.std(0) + 1e-6
    a = np.c_[np.ones(len(x)), (x - mean) / spread]
    w = np.zeros(a.shape[1])
    ridge = np.diag([1e-6] + [1e-2] * x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        w -= np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + ridge, a.T @ (p - y) + ridge @ w)
    slopes = w[1:] / spread
    return (float(w[0] - slopes @ mean), *map(float, slopes))


def _dictionary(texts: list[str]) -> bytes:
    blocks = [b for t in texts for b in _blocks(t)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks, level=LEVEL).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: its end is the dictionary
        return b"".join(blocks)[-DICTIONARY_BYTES:]


def fit_quality(labelled: DataFrame, sample: int = LABELLED) -> QualityModel:
    """A model from ``labelled`` (doc_id, text, quality 1 for good or 0 for bad).

    Fits on at most ``sample`` rows of up to LONGEST characters, chosen by a
    hash of the id; rows with a null text or label are skipped. With labels of
    one kind only, every text gets the same score, that kind's share after
    adding one row of each.
    """
    rows = labelled_sample(labelled, sample, LONGEST)
    built, held = rows[::2], rows[1::2]
    sides = [[t for t, q in built if q == side] for side in (1, 0)]
    good = sum(q for _, q in rows)
    if not all(sides) or len({q for _, q in held}) < 2:
        prior = (good + 1) / (len(rows) + 2)
        return QualityModel(b"", b"", (float(np.log(prior / (1 - prior))), 0.0, 0.0, 0.0, 0.0, 0.0))
    model = QualityModel(*map(_dictionary, sides), (0.0,) * 6)
    curve = _logistic(model.features([t for t, _ in held]), np.array([q for _, q in held], float))
    return QualityModel(model.good, model.bad, curve)


def score_quality(docs: DataFrame, model: QualityModel, score: str = "score") -> DataFrame:
    """``docs`` with a score (0 to 1, higher is better) of every row's whole text.

    A null text is scored as an empty one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores, pa.float64())], names=[*batch.schema.names, score]
            )

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(score, DoubleType())]))


def keep_good(docs: DataFrame, model: QualityModel, least: float = GOOD) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``, columns unchanged."""
    score = free_name(docs, "_quality")
    return score_quality(docs, model, score).where(F.col(score) >= least).drop(score)
