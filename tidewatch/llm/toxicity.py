"""Toxic spans and document scores from a linear-chain conditional random field.

The chain has two states, clean and toxic. A word's score comes from hashed
features of the word and its neighbours; forward-backward marginals give
each word's probability of being toxic, and their aggregates the document's.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.arrow import Words, add_columns, hash_strings
from tidewatch.llm.samples import drawn_texts, not_held_out, sampled

# Texts are laid out in rows of so many words, which keeps all chains of a batch in one array.
# Training takes rows as excerpts; tagging carries the messages of a text from row to row.
CHAIN = 64
SAMPLE = 1000
FOLDS, HELD_OUT = 5, 0
SPAN_PROBABILITY = 0.5

SCHEMA = "score double, spans array<struct<start:int,end:int,probability:double>>"


def word_features(vocabulary: pa.Array) -> np.ndarray:
    """Hashed features of each distinct word: its letters, and its first four and six."""
    bare = pc.utf8_lower(pc.utf8_trim(vocabulary, characters="""!"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~“”«»„…¡¿"""))
    kinds = [bare, pc.utf8_slice_codeunits(bare, 0, 4), pc.utf8_slice_codeunits(bare, 0, 6)]
    out = []
    for i, kind in enumerate(kinds):
        distinct = kind.dictionary_encode()
        out.append((hash_strings(distinct.dictionary) + np.uint64(i))[distinct.indices.to_numpy()])
    return np.stack(out, axis=1)


@dataclass
class ToxicityModel:
    """Weights by feature (for the word itself, the word before it and the word after), transitions, document weights.

    ``features`` is sorted; the weights have one more place for all other features.
    """

    features: np.ndarray
    own: np.ndarray
    before: np.ndarray
    after: np.ndarray
    transitions: np.ndarray
    document: np.ndarray

    def places(self, features: np.ndarray) -> np.ndarray:
        """Where the weights of the features are."""
        none = len(self.features)
        if not none:
            return np.zeros(features.shape, np.int64)
        at = np.minimum(np.searchsorted(self.features, features), none - 1)
        return np.where(self.features[at] == features, at, none)

    def pruned(self, least: float = 0.02) -> ToxicityModel:
        """The model without features whose weights are all close to zero."""
        weights = np.stack([self.own, self.before, self.after])
        stays = np.append(np.abs(weights[:, :-1]).max(axis=0) >= least, True)
        return replace(self, features=self.features[stays[:-1]], own=self.own[stays], before=self.before[stays],
                       after=self.after[stays])

    def emissions(self, features: np.ndarray, codes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Log odds of toxic against clean for each word, from itself and its neighbours in the text."""
        at = self.places(features)
        own, before, after = (w[at].sum(axis=1) for w in (self.own, self.before, self.after))
        out = own[codes]
        out[1:] += np.where(first[1:], 0, before[codes[:-1]])
        out[:-1] += np.where(last[:-1], 0, after[codes[1:]])
        return out


def chains(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Row and column of each word when texts are laid out in rows of CHAIN words."""
    counts = np.diff(offsets)
    rows = -(-counts // CHAIN)
    within = np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)
    first_row = np.repeat(np.cumsum(rows) - rows, counts)
    return first_row + within // CHAIN, within % CHAIN, int(rows.sum())


def carried(odds: np.ndarray, transitions: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Messages to the first word of each row from the words before it, and to its last word from those after it.

    ``first`` marks the rows that begin a text. A row is a 2 x 2 matrix from
    the state before it to the state of its last word, so the messages of a
    whole text pass through one matrix a row. A text ends in the clean state.
    """
    stay, leave, enter = np.exp(transitions).tolist()
    before, after = np.ones(len(first)), np.full(len(first), leave)
    if first.all():
        return before, after
    # Weight of a clean and of a toxic word here, after a clean (0) and after a toxic (1) word before the row.
    clean = np.where(first, [[1.0], [0.0]], [[1.0], [leave]])
    toxic = np.where(first, [[0.0], [1.0]], [[enter], [stay]]) * odds[0]
    for t in range(1, len(odds)):
        clean, toxic = clean + leave * toxic, odds[t] * (enter * clean + stay * toxic)
        if t % 8 == 0 or t == len(odds) - 1:
            total = (clean + toxic).sum(axis=0)
            clean, toxic = clean / total, toxic / total
    steps = list(zip(first.tolist(), *clean.tolist(), *toxic.tolist()))
    c = x = 1.0
    for k, (begins, cc, cx, xc, xx) in enumerate(steps):
        if begins:
            c = x = 1.0
        else:
            before[k] = (enter * c + stay * x) / (c + leave * x)
        c, x = cc * c + cx * x, xc * c + xx * x
        c, x = c / (c + x), x / (c + x)
    ratio = leave
    for k in range(len(steps) - 1, -1, -1):
        begins, cc, cx, xc, xx = steps[k]
        after[k] = ratio
        ratio = leave if begins else (cx + xx * ratio) / (cc + xc * ratio)
    return before, after


def marginals(odds: np.ndarray, transitions: np.ndarray, before: np.ndarray | float = 1.0,
              after: np.ndarray | float = 1.0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward and backward messages as toxic/clean ratios, and toxic probabilities; odds is positions x chains.

    ``before`` and ``after`` are the messages from outside to the first and the last position.
    """
    stay, leave, enter = np.exp(transitions).astype(odds.dtype)     # toxic-toxic, toxic-clean, clean-toxic
    forward, backward = np.empty_like(odds), np.ones_like(odds)
    forward[0] = odds[0] * before
    backward[-1] = after
    for t in range(1, len(odds)):
        forward[t] = odds[t] * (enter + stay * forward[t - 1]) / (1 + leave * forward[t - 1])
    for t in range(len(odds) - 2, -1, -1):
        ahead = odds[t + 1] * backward[t + 1]
        backward[t] = (leave + stay * ahead) / (1 + enter * ahead)
    both = forward * backward
    return forward, backward, both / (1 + both)


def tag(model: ToxicityModel, words: Words) -> np.ndarray:
    """Probability of being toxic for each word of a slice."""
    if not len(words.codes):
        return np.zeros(0)
    first = np.zeros(len(words.codes), bool)
    last = first.copy()
    filled = words.counts > 0
    first[words.offsets[:-1][filled]] = True
    last[words.offsets[1:][filled] - 1] = True
    scores = model.emissions(word_features(words.vocabulary), words.codes, first, last)
    row, column, rows = chains(words.offsets)
    odds = np.zeros((CHAIN, rows), np.float64)
    odds[column, row] = np.exp(np.clip(scores, -20, 20))
    begins = np.zeros(rows, bool)
    begins[row[first]] = True
    # Cells past the end of a text are clean for certain, as is the end of a text that fills its last row.
    return marginals(odds, model.transitions, *carried(odds, model.transitions, begins))[2][column, row]


def aggregates(chances: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text: 1, its largest word probability and the log of one plus the sum of those that make spans."""
    total = np.concatenate([[0], np.cumsum(np.where(chances >= SPAN_PROBABILITY, chances, 0))])
    sums = total[offsets[1:]] - total[offsets[:-1]]
    most = np.zeros(len(offsets) - 1)
    filled = np.flatnonzero(np.diff(offsets))
    if len(filled):
        most[filled] = np.maximum.reduceat(chances, offsets[:-1][filled])
    return np.stack([np.ones(len(most)), most, np.log1p(np.maximum(sums, 0))], axis=1)


def score(model: ToxicityModel, texts: pa.Array) -> list[pa.Array]:
    words = Words(texts)
    chances = tag(model, words)
    scores = 1 / (1 + np.exp(-aggregates(chances, words.offsets) @ model.document))
    spans: list[list[dict]] = [[] for _ in range(len(texts))]
    hits = np.flatnonzero(chances >= SPAN_PROBABILITY)
    owners = np.searchsorted(words.offsets, hits, side="right") - 1
    for owner in np.unique(owners):
        places = [m.span() for m in re.finditer(r"[^\x20\x09-\x0D]+", texts[int(owner)].as_py())]
        for hit in hits[owners == owner]:
            start, end = places[hit - words.offsets[owner]]
            spans[owner].append({"start": start, "end": end, "probability": float(chances[hit])})
    return [pa.array(scores, pa.float64()), pa.array(spans, pa.list_(pa.struct(
        [("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())])))]


def label_words(words: Words, toxic: np.ndarray, share: float = 0.03) -> np.ndarray:
    """Mark the words that explain the toxic labels of whole texts.

    Features found (almost) only in toxic texts are taken one by one, each
    time the one found in most texts not yet explained; equally one-sided
    features in at least ``share`` of the toxic texts are added.
    """
    least = max(2, round(0.01 * toxic.sum()))
    names, features = np.unique(word_features(words.vocabulary), return_inverse=True)
    features = features.reshape(-1, 3)[words.codes]
    size = len(names)
    owners = words.owners().astype(np.int64)
    owner, feature = np.divmod(np.unique(np.concatenate([owners * size + f for f in features.T])), size)
    found = np.bincount(feature[toxic[owner]], minlength=size)
    elsewhere = np.bincount(feature[~toxic[owner]], minlength=size)
    one_sided = (found >= least) & (elsewhere <= 0.02 * found)
    chosen = one_sided & (found >= max(6, share * toxic.sum()))
    open_texts = toxic.copy()
    open_texts[owner[chosen[feature]]] = False
    while open_texts.any():
        gains = np.bincount(feature[open_texts[owner] & one_sided[feature]], minlength=size)
        best = int(gains.argmax())
        if gains[best] < least:
            break
        chosen[best] = True
        open_texts[owner[feature == best]] = False
    return chosen[features].any(axis=1) & toxic[owners]


def fit(texts: list[str], toxic: list[bool], share: float = 0.1, passes: int = 12, rate: float = 0.5) -> ToxicityModel:
    """Train on labelled documents; without both labels present every score is that of the common label.

    ``share`` is the part of all documents that is toxic, whatever the sample holds.
    """
    truth = np.array(toxic, bool)
    words = Words(pa.array(texts, pa.string()))
    names, features = np.unique(word_features(words.vocabulary), return_inverse=True)
    features = features.reshape(-1, 3)
    size = len(names) + 1
    model = ToxicityModel(names, *(np.zeros(size) for _ in range(3)), np.array([0.0, 0.0, -5.0]), np.array([-3.0, 0.0, 0.0]))
    if truth.all() or not truth.any():
        model.document[0] = 3.0 if len(truth) and truth.all() else -3.0
        return model.pruned()
    labels = label_words(words, truth)
    row, column, rows = chains(words.offsets)
    grid = np.full((rows, CHAIN), -1)
    grid[row, column] = np.arange(len(words.codes))
    marked = np.zeros(rows, bool)
    marked[row[labels]] = True
    rng = np.random.default_rng(7)
    plain = np.flatnonzero(~marked)
    use = np.concatenate([np.flatnonzero(marked), rng.permutation(plain)[:max(2000, 2 * int(marked.sum()))]])[:20_000]
    squares = [np.full(size, 1e-6) for _ in range(3)]
    moved = np.full(3, 1e-6)
    for _ in range(passes):
        for part in np.array_split(rng.permutation(use), max(1, len(use) // 500)):
            at = grid[part]
            inside = at >= 0
            codes = words.codes[np.maximum(at, 0)]
            own = features[codes]
            value = model.own[own].sum(axis=2)
            value[:, 1:] += model.before[own[:, :-1]].sum(axis=2)
            value[:, :-1] += model.after[own[:, 1:]].sum(axis=2) * inside[:, 1:]
            odds = np.where(inside, np.exp(np.clip(value, -20, 20)), 0).T
            forward, backward, chance = marginals(odds, model.transitions)
            wanted = (labels[np.maximum(at, 0)] & inside).astype(float)
            error = np.where(inside, chance.T - wanted, 0) / len(part)
            for weights, square, ids, slope in (
                    (model.own, squares[0], own, error), (model.before, squares[1], own[:, :-1], error[:, 1:]),
                    (model.after, squares[2], own[:, 1:], error[:, :-1] * inside[:, 1:])):
                total = np.bincount(ids.ravel(), np.repeat(slope.ravel(), ids.shape[2]), minlength=size) + 1e-5 * weights
                square += total ** 2
                weights -= rate * total / np.sqrt(square)
            # Expected minus observed transitions between neighbours.
            stay, leave, enter = np.exp(model.transitions)
            f, b = forward[:-1], odds[1:] * backward[1:]
            norm = 1 + leave * f + enter * b + stay * f * b
            seen, both = wanted.T, inside.T[1:]
            slopes = np.array([
                ((stay * f * b / norm - seen[:-1] * seen[1:]) * both).sum(),
                ((leave * f / norm - seen[:-1] * (1 - seen[1:])) * both).sum(),
                ((enter * b / norm - (1 - seen[:-1]) * seen[1:]) * both).sum()]) / len(part)
            moved += slopes ** 2
            model.transitions -= 0.1 * slopes / np.sqrt(moved)
    model = model.pruned()
    inputs = aggregates(tag(model, words), words.offsets)
    weights = np.where(truth, share / truth.sum(), (1 - share) / (~truth).sum()) * len(truth)
    for _ in range(3000):     # logistic regression with a weak penalty
        chance = 1 / (1 + np.exp(-inputs @ model.document))
        model.document = model.document - inputs.T @ (weights * (chance - truth)) / len(truth) - 2e-4 * model.document
    return model


def train(documents: DataFrame, labels: DataFrame, most: int = SAMPLE) -> ToxicityModel:
    """Fit on at most ``most`` toxic and as many clean documents outside the held-out fold.

    One task fits the model on this sample of bounded size, so that its texts and features take no memory of the driver.
    """
    known = labels.where(not_held_out("doc_id", FOLDS, HELD_OUT) & F.col("toxic").isNotNull()) \
        .groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    share = min(max(known.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0, 0.01), 0.99)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sampled([row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True)], most)
        model = fit([t for t, _ in rows], [y for _, y in rows], share)
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(vars(model))], pa.binary())], names=["model"])

    fitted = drawn_texts(documents, "toxic", "doc_id", most, labels=known).repartition(1).mapInArrow(run, "model binary").collect()
    return ToxicityModel(**pickle.loads(fitted[0]["model"])) if fitted else fit([], [], share)


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text",
                   keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1), ``spans`` (toxic words by character offset) and ``predicted`` to every row.

    Whole texts are scored; a null or empty text gets the score of a text
    without toxic words and no spans. Columns of the same names are replaced.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)     # weights of a fixed size
    return add_columns(documents, text, SCHEMA, lambda texts: score(sent.value, texts), keep) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score, verdict and spans of every document, learnt from the labels outside the held-out fold."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    model = train(documents, spark.read.parquet(f"{tables}/labels.parquet"))
    return score_toxicity(documents, model, keep=["doc_id"]).select(
        "doc_id", (~not_held_out("doc_id", FOLDS, HELD_OUT)).alias("held_out"), "score", "predicted", "spans")
