"""Language of documents from a small convolutional network over bytes.

Filters of several widths run over every window of fixed length; each
filter's maximum over the window feeds a softmax layer. As bytes are
discrete, a filter is a table of one weight for each byte value and
position, so a window needs look-ups and sums only.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.arrow import add_columns
from tidewatch.llm.samples import not_held_out, per_class_sample

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
SAMPLE = 400
FOLDS, HELD_OUT = 3, 1
UNKNOWN = "und"
# Windows looked at together.
GROUP = 512


@dataclass
class LanguageModel:
    """Filter tables (position x byte x filter) padded to the widest filter, and the softmax layer."""

    languages: list[str]
    filters: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts into rows of WINDOW bytes, filled up with zeros; every byte is in one row. Also the row's text."""
    sizes = np.diff(offsets)
    rows = -(-sizes // WINDOW)
    owners = np.repeat(np.arange(len(sizes)), rows)
    out = np.zeros((int(rows.sum()), WINDOW), np.uint8)
    within = np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)
    out.reshape(-1)[np.repeat((np.cumsum(rows) - rows) * WINDOW, sizes) + within] = data
    return out, owners


def pooled(filters: np.ndarray, rows: np.ndarray, places: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Largest response of each filter in each window, and where it is if asked for."""
    spare = np.zeros((len(rows), max(WIDTHS) - 1), np.uint8)
    padded = np.concatenate([rows, spare], axis=1).astype(np.int32)
    # Two neighbouring bytes share one table, which halves the look-ups.
    front = (filters[0][:, None] + filters[1][None]).reshape(1 << 16, -1)
    back = (filters[2][:, None] + filters[3][None]).reshape(1 << 16, -1)
    pairs = padded[:, :-1] << 8 | padded[:, 1:]
    most = np.empty((len(rows), filters.shape[2]), np.float32)
    where = np.empty((len(rows), filters.shape[2]), np.int64) if places else None
    for start in range(0, len(rows), 64):
        part = pairs[start:start + 64]
        response = front[part[:, :WINDOW]]
        response += back[part[:, 2:WINDOW + 2]]
        if places:
            where[start:start + 64] = response.argmax(axis=1)
        most[start:start + 64] = response.max(axis=1)
    return most, where


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the lower-cased texts and the offsets of the texts."""
    lowered = pa.compute.utf8_lower(texts).cast(pa.large_binary())
    sizes = pa.compute.binary_length(lowered).to_numpy(zero_copy_only=False)
    offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    data = np.frombuffer(lowered.buffers()[2] or b"", np.uint8)
    start = np.frombuffer(lowered.buffers()[1], np.int64)[lowered.offset] if len(lowered) else 0
    return data[start:start + offsets[-1]], offsets


def fit(texts: list[str], languages: list[str], steps: int = 500, batch: int = 256, rate: float = 0.05) -> LanguageModel:
    """Train on windows of labelled texts; without any there is no language to predict."""
    names = sorted(set(languages))
    rng = np.random.default_rng(11)
    size = len(WIDTHS) * FILTERS
    used = np.zeros((max(WIDTHS), 1, size), np.float32)
    for i, width in enumerate(WIDTHS):
        used[:width, :, i * FILTERS:(i + 1) * FILTERS] = 1
    filters = (rng.normal(0, 0.3, (max(WIDTHS), 256, size)) * used).astype(np.float32)
    weights, bias = rng.normal(0, 0.3, (size, len(names))), np.zeros(len(names))
    model = LanguageModel(names, filters, weights, bias)
    if len(names) < 2:
        return model
    rows, owners = windows(*to_bytes(pa.array(texts, pa.string())))
    truth = np.searchsorted(names, languages)[owners]
    squares = [np.full(a.shape, 1e-4) for a in (filters, weights, bias)]
    for _ in range(steps):
        # As many windows of each language, whatever their number.
        pick = np.concatenate([rng.choice(np.flatnonzero(truth == k), batch // len(names) + 1) for k in np.unique(truth)])
        inputs, wanted = rows[pick], truth[pick]
        most, where = pooled(filters, inputs, places=True)
        hidden = np.tanh(most)
        error = softmax(hidden @ weights + bias)
        error[np.arange(len(pick)), wanted] -= 1
        error /= len(pick)
        back = (error @ weights.T) * (1 - hidden ** 2)
        slope = np.zeros_like(filters)
        padded = np.concatenate([inputs, np.zeros((len(pick), max(WIDTHS) - 1), np.uint8)], axis=1)
        for k in range(max(WIDTHS)):
            seen = padded[np.arange(len(pick))[:, None], where + k].astype(np.int64)
            flat = np.bincount((seen * size + np.arange(size)).ravel(), back.ravel(), minlength=256 * size)
            slope[k] = flat.reshape(256, size)
        slopes = (slope * used, hidden.T @ error + 1e-4 * weights, error.sum(axis=0))
        for value, square, g in zip((filters, weights, bias), squares, slopes, strict=True):
            square += g ** 2
            value -= (rate * g / np.sqrt(square)).astype(value.dtype)
    return model


def predict(model: LanguageModel, texts: pa.Array) -> list[pa.Array]:
    """Language and its probability: the windows' log probabilities, averaged by text."""
    rows, owners = windows(*to_bytes(texts))
    total = np.zeros((len(texts), len(model.languages)))
    for start in range(0, len(rows), GROUP):
        part = slice(start, start + GROUP)
        chance = softmax(np.tanh(pooled(model.filters, rows[part])[0]) @ model.weights + model.bias)
        first = owners[part][0]
        for k in range(len(model.languages)):
            sums = np.bincount(owners[part] - first, np.log(chance[:, k] + 1e-9))
            total[first:first + len(sums), k] += sums
    lettered = np.array([any(map(str.isalpha, t)) for t in texts.to_pylist()], bool)
    if not model.languages:
        return [pa.array([UNKNOWN] * len(texts)), pa.array(np.zeros(len(texts)))]
    chance = softmax(total / np.maximum(np.bincount(owners, minlength=len(texts)), 1)[:, None])
    best = chance.argmax(axis=1)
    named = np.where(lettered, np.array(model.languages, object)[best], UNKNOWN)
    return [pa.array(named, pa.string()), pa.array(np.where(lettered, chance.max(axis=1), 0.0), pa.float64())]


def train(documents: DataFrame, most: int = SAMPLE) -> LanguageModel:
    """Fit on at most ``most`` documents of each language outside the held-out fold."""
    rows = per_class_sample(documents.where(not_held_out("doc_id", FOLDS, HELD_OUT)), "lang", "doc_id", most)
    return fit([t for t, _ in rows], [y for _, y in rows])


def identify_languages(documents: DataFrame, model: LanguageModel, text: str = "text",
                       keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, from the whole text.

    A null text or one without a letter is ``und`` with score 0. Columns of
    the same names are replaced.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)     # tables of a fixed size
    return add_columns(documents, text, "lang_pred string, score double",
                       lambda texts: predict(sent.value, texts), keep)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learnt from the documents outside the held-out fold."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    return identify_languages(documents, train(documents), keep=["doc_id"]).select(
        "doc_id", (~not_held_out("doc_id", FOLDS, HELD_OUT)).alias("held_out"), "lang_pred", "score")
