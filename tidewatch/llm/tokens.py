"""Byte-pair encoding of documents with a published vocabulary, and its inverse.

Reads vocabulary files in the JSON format of the tokenizers library whose
words end in a marker: text is composed (NFC), lower-cased and split by a
pattern, and a word's bytes are merged pair by pair, lowest rank first.
"""

from __future__ import annotations

import json
import os
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidewatch.llm.arrow import Words, add_columns, expand

VOCABULARY_FILE = "word_bpe_49k.json"


def byte_characters() -> list[str]:
    """The printable character that stands for each byte value in vocabulary files."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class Vocabulary:
    """Ids, merge table and split pattern of one vocabulary file."""

    def __init__(self, text: str):
        spec = json.loads(text)
        model = spec["model"]
        ids = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [""] * (max([*ids.values(), *self.special.values()]) + 1)
        for token, i in [*ids.items(), *self.special.items()]:
            self.tokens[i] = token
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")["pattern"]["Regex"]
        self.pieces = regex.compile(split.replace(r"\s", r"\p{White_Space}"))
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        end = model["end_of_word_suffix"] or ""
        characters = byte_characters()
        self.inner = np.array([ids[c] for c in characters], np.int64)
        self.last = np.array([ids[c + end] for c in characters], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.size = len(self.tokens)
        keys = np.array([ids[a] * self.size + ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many words in one flat array, and the number of ids of each word.

        Every round finds the pair of lowest rank of each word by binary
        search over the sorted pair keys and merges all its occurrences,
        from the left where they overlap. A merge makes only pairs of a
        higher rank, so this equals merging one pair at a time.
        """
        lengths = np.array([len(w) for w in words], np.int64)
        flat = np.frombuffer(b"".join(words), np.uint8)
        symbols = self.inner[flat]
        symbols[np.cumsum(lengths) - 1] = self.last[flat[np.cumsum(lengths) - 1]]
        owners = np.repeat(np.arange(len(words)), lengths)
        done_symbols, done_owners = [], []
        none = len(self.ranks)
        while len(symbols):
            keys = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, keys), none - 1)
            rank = np.where((self.keys[at] == keys) & (owners[:-1] == owners[1:]), self.ranks[at], none)
            rank = np.append(rank, none)
            starts = np.flatnonzero(np.append(True, owners[1:] != owners[:-1]))
            sizes = np.diff(np.append(starts, len(owners)))
            least = np.minimum.reduceat(rank, starts)
            active = np.repeat(least < none, sizes)
            done_symbols.append(symbols[~active])
            done_owners.append(owners[~active])
            chosen = (rank == np.repeat(least, sizes)) & active
            # Of overlapping occurrences (as in "aaa") every second one stands, counted from the left.
            at = np.arange(len(chosen))
            run = at - np.maximum.accumulate(np.where(chosen, -1, at))
            chosen &= run % 2 == 1
            symbols = np.where(chosen, self.merged[np.minimum(rank, none - 1)], symbols)
            stays = active & ~np.append(False, chosen[:-1])
            symbols, owners = symbols[stays], owners[stays]
        symbols, owners = np.concatenate([*done_symbols, symbols]), np.concatenate([*done_owners, owners])
        order = np.argsort(owners, kind="stable")
        return symbols[order], np.bincount(owners, minlength=len(words))

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text, as a list array."""
        words = Words(texts)
        known: dict[str, int] = {}
        rows: list[int] = []       # pieces (at 0 and above) and special tokens (-1 - id), chunk after chunk
        counts = []
        for chunk in words.vocabulary.to_pylist():
            before = len(rows)
            parts = self.specials.split(chunk) if self.specials and "<" in chunk else (chunk,)
            for part in parts:
                if part in self.special:
                    rows.append(-1 - self.special[part])
                    continue
                if not part.isascii():
                    part = "".join([c.lower() for c in unicodedata.normalize("NFC", part)])
                else:
                    part = part.lower()
                pieces = (part,) if part.isalpha() else self.pieces.findall(part)
                rows.extend([known.setdefault(p, len(known)) for p in pieces])
            counts.append(len(rows) - before)
        ids, sizes = self.merge([p.encode() for p in known]) if known else (np.zeros(0, np.int64),) * 2
        # Special tokens follow the pieces in one table of id runs.
        special = np.array(sorted(self.special.values()), np.int64)
        ids, sizes = np.concatenate([ids, special]), np.concatenate([sizes, np.ones(len(special), np.int64)])
        pieces = np.array(rows, np.int64)
        is_special = pieces < 0
        pieces[is_special] = len(known) + np.searchsorted(special, -1 - pieces[is_special])
        ids, sizes = spread(ids, sizes, pieces, np.array(counts, np.int64))
        ids, sizes = spread(ids, sizes, words.codes, words.counts)
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))


def spread(values: np.ndarray, sizes: np.ndarray, picks: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join the runs of ``values`` named by ``picks``; ``groups`` picks make one new run each."""
    starts = np.cumsum(sizes) - sizes
    taken = sizes[picks]
    total = np.concatenate([[0], np.cumsum(taken)])
    ends = np.concatenate([[0], np.cumsum(groups)])
    return values[expand(starts[picks], taken)], np.diff(total[ends])


def share(spark: SparkSession, path: str) -> Broadcast:
    """Send a vocabulary, whose size is fixed, to all executors."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(Vocabulary(file.read()))


def encode(documents: DataFrame, vocabulary: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``ids``, the token ids of each whole text (an empty list for a null or empty one).

    ``vocabulary`` is the path of a vocabulary file on the machine that runs
    this. Strings of special tokens in a text become those tokens.
    """
    sent = share(documents.sparkSession, vocabulary)
    return add_columns(documents, text, "ids array<int>", lambda texts: [sent.value.encode(texts)], keep)


def decode(encoded: DataFrame, vocabulary: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the tokens of each row joined by spaces, word-end markers included.

    The format has no decoding rule of its own, so this is its plain
    decoding; a null list gives an empty text.
    """
    sent = share(encoded.sparkSession, vocabulary)
    encoded = encoded.drop("decoded")
    schema = StructType([*encoded.schema, StructField("decoded", StringType())])

    def run(batches):
        tokens = pa.array(sent.value.tokens)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                lists = part.column(ids)
                counts = pc.fill_null(lists.value_lengths(), 0).to_numpy(zero_copy_only=False)
                ends = np.concatenate([[0], np.cumsum(counts)])
                words = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), tokens.take(lists.flatten()))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pc.binary_join(words, " ")], names=[*part.schema.names, "decoded"])

    return encoded.mapInArrow(run, schema)


def token_digests(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded text of every document."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    encoded = encode(documents, path, keep=["doc_id"])
    return decode(encoded, path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
