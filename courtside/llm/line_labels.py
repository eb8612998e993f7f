"""Quality rules with a line labeller: counts per text, then a linear-chain CRF.

The rules count words, symbols, repeated lines and repeated runs of words, and
fail texts that are too short or mostly repetition. For the others, every line
is labelled content or boilerplate by a conditional random field over the
text's lines: a line's own features and its neighbours' labels decide together,
by Viterbi decoding. A text stays when enough of its words are in content lines.

The field is trained on texts labelled good or bad as a whole: all lines of a
text carry its label. Decoding runs over all texts of a slice at once, line
by line, so Python loops over line numbers and never over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.columns import labelled_sample
from courtside.llm.words import _SPACE, mix, powers, slices, windows, word_hashes

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 8
LEAST_WORDS = 20
# Repeated words in percent of all words from which a text fails.
MOST_REPEATED = 30
CONTENT_SHARE = 0.5
# Texts that the field is trained on, at most, and their greatest length.
TRAINING_TEXTS = 3_000
TRAINING_CHARS = 20_000

_IS_SYMBOL = np.zeros(256, np.int64)
_IS_SYMBOL[list(SYMBOLS)] = 1
_STARTS_CHAR = np.array([(b & 0xC0) != 0x80 for b in range(256)])
_KINDS = {
    "upper": np.array([65 <= b <= 90 for b in range(256)], np.int64),
    "digit": np.array([48 <= b <= 57 for b in range(256)], np.int64),
    "marks": np.array([b in b"!?" for b in range(256)], np.int64),
}
_LINE_VALUES = np.random.default_rng(577).integers(1, 1 << 63, 256, dtype=np.uint64)


def _before(values: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(values)))


@dataclass
class Lines:
    """The lines of some texts: where each text's begin, their words and features."""

    bounds: np.ndarray
    words: np.ndarray
    features: np.ndarray


def measure(texts: list[bytes]) -> tuple[np.ndarray, Lines]:
    """Per text n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words; and its lines."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(sizes + 1)
    begins = ends - sizes - 1

    line_ends = np.flatnonzero(data == 10) + 1
    line_begins = np.concatenate(([0], line_ends[:-1]))
    bounds = np.searchsorted(line_begins, np.concatenate((begins, ends[-1:])))
    text_of_line = np.repeat(np.arange(len(texts)), np.diff(bounds))

    space = _SPACE[data]
    first = ~space & np.concatenate(([True], space[:-1]))
    words_before = _before(first)
    hashes, word_bounds = word_hashes(texts)
    chars = _before(~space & _STARTS_CHAR[data])
    symbols = _before(_IS_SYMBOL[data])

    up, down = powers(len(data))
    line_hash = np.add.reduceat(_LINE_VALUES[data] * up, line_begins) * down[line_begins]
    line_words = words_before[line_ends] - words_before[line_begins]
    own = mix(line_hash) + mix(text_of_line.astype(np.uint64) + np.uint64(1))
    own[line_words == 0] = np.arange((line_words == 0).sum())
    _, earliest, which = np.unique(own, return_index=True, return_inverse=True)
    seen = (earliest[which] < np.arange(len(own))) & (line_words > 0)

    repeated = np.zeros(len(hashes) + 1, np.int64)
    runs = windows(hashes, REPEAT_WORDS)
    if len(runs):
        text_of_run = np.searchsorted(word_bounds, np.arange(len(runs)), "right") - 1
        whole = np.arange(len(runs)) + REPEAT_WORDS <= word_bounds[text_of_run + 1]
        at = np.flatnonzero(whole)
        keys = runs[at] + mix(text_of_run[at].astype(np.uint64) + np.uint64(1))
        _, which, count = np.unique(keys, return_inverse=True, return_counts=True)
        at = at[count[which] > 1]
        np.add.at(repeated, at, 1)
        np.add.at(repeated, at + REPEAT_WORDS, -1)
    covered = _before(np.cumsum(repeated)[:-1] > 0)

    counts = np.stack(
        [
            np.diff(word_bounds),
            chars[ends] - chars[begins],
            symbols[ends] - symbols[begins],
            np.diff(_before(seen)[bounds]),
            np.diff(covered[word_bounds]),
        ],
        1,
    )

    def per_line(before: np.ndarray) -> np.ndarray:
        return before[line_ends] - before[line_begins]

    size = np.maximum(line_ends - line_begins - 1, 1)
    some = np.maximum(line_words, 1)
    line_repeats = covered[words_before[line_ends]] - covered[words_before[line_begins]]
    shares = [per_line(_before(kind[data])) / size for kind in _KINDS.values()]
    last = data[np.maximum(line_ends - 2, 0)]
    features = np.stack(
        [
            np.ones(len(size)),
            np.minimum(per_line(symbols) / some, 1),
            *shares,
            np.log1p(line_words) / 5,
            np.minimum(per_line(chars) / some, 20) / 20,
            line_repeats / some,
            seen,
            (last == ord(".")),
            line_words == 0,
        ],
        1,
    ).astype(float)
    return counts, Lines(bounds, line_words, features)


def _steps(bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For line number 0, 1, ...: the texts that have it, longest first, and its index."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    lengths, begins = lengths[order], bounds[:-1][order]
    for k in range(int(lengths[0]) if len(lengths) else 0):
        alive = int(np.searchsorted(-lengths, -k, "left"))
        yield order[:alive], begins[:alive] + k


@dataclass(frozen=True)
class LineField:
    """A linear-chain CRF with labels 0 (boilerplate) and 1 (content)."""

    emission: np.ndarray  # features x 2
    transition: np.ndarray  # 2 x 2, from the earlier line's label

    def decode(self, lines: Lines) -> np.ndarray:
        """The most likely label of every line (Viterbi)."""
        own = lines.features @ self.emission
        best = own.copy()
        came = np.zeros(own.shape, np.int8)
        steps = list(_steps(lines.bounds))
        for _, at in steps[1:]:
            options = best[at - 1][:, :, None] + self.transition
            came[at] = options.argmax(1)
            best[at] += options.max(1)
        labels = np.zeros(len(own), np.int8)
        label_of_text = np.full(len(lines.bounds) - 1, -1, np.int8)
        for texts, at in reversed(steps):
            now = label_of_text[texts]
            labels[at] = np.where(now < 0, best[at].argmax(1), now)
            label_of_text[texts] = came[at, labels[at]]
        return labels

    def gradient(self, lines: Lines, truth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of the mean log-likelihood per line, from forward and backward sums."""
        own = lines.features @ self.emission
        forward, backward = own.copy(), np.zeros_like(own)
        steps = list(_steps(lines.bounds))
        for _, at in steps[1:]:
            forward[at] += np.logaddexp.reduce(forward[at - 1][:, :, None] + self.transition, axis=1)
        for _, at in reversed(steps[1:]):
            ahead = (own[at] + backward[at])[:, None, :] + self.transition
            backward[at - 1] = np.logaddexp.reduce(ahead, axis=2)
        joint = forward + backward
        total = np.logaddexp.reduce(joint, axis=1, keepdims=True)
        wrong = np.eye(2)[truth] - np.exp(joint - total)
        change = np.zeros((2, 2))
        for _, at in steps[1:]:
            pair = forward[at - 1][:, :, None] + self.transition + (own[at] + backward[at])[:, None, :]
            np.add.at(change, (truth[at - 1], truth[at]), 1)
            change -= np.exp(pair - total[at][:, :, None]).sum(0)
        return lines.features.T @ wrong / len(own), change / len(own)


def fit_lines(labelled: DataFrame, sample: int = TRAINING_TEXTS, rounds: int = 150) -> LineField:
    """A field from ``labelled`` (doc_id, text, quality 1 for good or 0 for bad).

    Trains on at most ``sample`` texts of up to TRAINING_CHARS characters,
    chosen by a hash of the id. Without usable rows every line is content.
    """
    rows = [(t.encode(), q) for t, q in labelled_sample(labelled, sample, TRAINING_CHARS)]
    _, lines = measure([t for t, _ in rows] or [b""])
    width = lines.features.shape[1]
    if not rows:
        always = np.zeros((width, 2))
        always[0, 1] = 1.0
        return LineField(always, np.zeros((2, 2)))
    truth = np.repeat(np.array([q for _, q in rows]), np.diff(lines.bounds))
    weights = [np.zeros((width, 2)), np.zeros((2, 2))]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, rounds + 1):
        slopes = LineField(*weights).gradient(lines, truth)
        for k, (w, slope) in enumerate(zip(weights, slopes, strict=True)):
            slope = slope - 1e-4 * w
            mean[k] = 0.9 * mean[k] + 0.1 * slope
            square[k] = 0.99 * square[k] + 0.01 * slope**2
            ahead = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
            weights[k] = w + 0.1 * ahead
    return LineField(*weights)


RULES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, content_share double, kept boolean"
)


def apply_rules(docs: DataFrame, field: LineField, least: float = CONTENT_SHARE) -> DataFrame:
    """One row per row of ``docs``: its counts, whether they fail it, and the verdict.

    A null text has no words and fails. content_share is the share of words in
    lines labelled content (0 without words).
    """
    names = [c.split()[0] for c in RULES.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in slices(batch.column(1).to_pylist()):
                counts, lines = measure(texts)
                n_words, repeats = counts[:, 0], counts[:, 4]
                content = _before(lines.words * field.decode(lines))
                share = np.diff(content[lines.bounds]) / np.maximum(n_words, 1)
                failed = (n_words < LEAST_WORDS) | (100 * repeats > MOST_REPEATED * n_words)
                columns = [*counts.T, failed, share, ~failed & (share >= least)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), *map(pa.array, columns)],
                    names=["doc_id", *names],
                )
                at += len(texts)

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {ids}, {RULES}")
