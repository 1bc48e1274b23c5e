"""Alignment of two tokenizers over the same texts: which tokens cover the same bytes.

Both tokenizers cut a text into tokens that end at certain bytes. Where both
end at once, a group of tokens of the one stands for a group of the other; the
last tokens of such a pair of groups are linked. Links counted over a whole
corpus tell which token of one vocabulary a token of the other corresponds to.
"""

from __future__ import annotations

import json
import os
import re
import uuid

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tidewatch.llm.arrow import expand, text_slices
from tidewatch.llm.tokens import byte_characters
from tidewatch.session import storage_dir

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
# How byte-level vocabularies split texts into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The fast encoder can't split longer runs of white space; texts with one go to the plain encoder.
LONGEST_GAP = 20_000
# Bytes of text aligned at once (or one text).
SLICE = 2 << 20


class ByteTokens:
    """Token ids of a byte-level vocabulary (a JSON file's text); strings of special tokens are plain text."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        special = {t["content"] for t in spec["added_tokens"]}
        values = {c: i for i, c in enumerate(byte_characters())}
        ids = {bytes(map(values.get, token)): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.bytes = [b""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            self.bytes[i] = token
        self.fast = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ids, special_tokens={})
        self.gap = re.compile(r"\s{%d}" % LONGEST_GAP)
        self.vocabulary = vocabulary

    def encode(self, text: str) -> list[int]:
        if len(text) >= LONGEST_GAP and self.gap.search(text):
            plain = Tokenizer.from_str(self.vocabulary)
            plain.encode_special_tokens = True
            return plain.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


class PieceTokens:
    """Token ids of a sentence-piece model; a piece's bytes hold a space for each of its word marks."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes = [bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
                      for i, piece in enumerate(map(self.model.id_to_piece, range(len(self.model))))]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def possible_links(first: list[bytes], second: list[bytes]) -> np.ndarray:
    """Sorted keys (id in first * size of second + id in second) of all tokens that can end together.

    Tokens that end at the same byte of a text share their last bytes, so one
    is a suffix of the other. This bounds the links by the vocabularies,
    however large the corpus.
    """
    keys = set()
    for tokens, others, weights in ((first, second, (len(second), 1)), (second, first, (1, len(second)))):
        known: dict[bytes, list[int]] = {}
        for i, token in enumerate(others):
            known.setdefault(token, []).append(i)
        for i, token in enumerate(tokens):
            for start in range(len(token)):
                keys.update([i * weights[0] + other * weights[1] for other in known.get(token[start:], ())])
    return np.array(sorted(keys), np.int64)


def common_ends(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int]]:
    """Stretches (i, j, n) over which a[i:i+n] equals b[j:j+n]: all values that two rising arrays share.

    Both must have the same last value. While tokens correspond one to one,
    the arrays agree at a constant shift j - i; probes of doubling width jump
    over such a stretch, and halving ones find its end. Behind it the side
    that ends first steps on until both agree again, at another shift.
    """
    size = a.itemsize
    a_bytes, b_bytes, a_list, b_list = a.tobytes(), b.tobytes(), a.tolist(), b.tolist()
    i = j = 0
    found = []
    while i < len(a_list):
        x, y = a_list[i], b_list[j]
        while x != y:
            if x < y:
                i += 1
                x = a_list[i]
            else:
                j += 1
                y = b_list[j]
        start, shift = i, j - i
        i += 1
        most = min(len(a_list), len(b_list) - shift)
        width = 1
        while i + width <= most and a_bytes[i * size:(i + width) * size] == b_bytes[(i + shift) * size:(i + shift + width) * size]:
            i += width
            width *= 2
        while width > 1:
            width //= 2
            if i + width <= most and a_bytes[i * size:(i + width) * size] == b_bytes[(i + shift) * size:(i + shift + width) * size]:
                i += width
        j = i + shift
        found.append((start, start + shift, i - start))
    return found


class Aligner:
    """Aligns slices of texts; built once in every task."""

    def __init__(self, vocabulary: str, model: bytes, links: np.ndarray):
        self.a, self.b, self.links = ByteTokens(vocabulary), PieceTokens(model), links
        self.a_bytes, self.b_bytes = pa.array(self.a.bytes, pa.binary()), pa.array(self.b.bytes, pa.binary())
        self.most = max(len(self.a.bytes), len(self.b.bytes))
        # Each id as text, followed by each mark that can stand behind it.
        self.written = pa.array([f"{i}{mark}" for mark in (",", "|", ";", "") for i in range(self.most)])

    def tokens(self, ids: list[list[int]], table: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, bytes]:
        """Flat ids, the place where each text's ids end, where each token's bytes end, and all bytes."""
        counts = np.array([0, *map(len, ids)], np.int64)
        flat = np.concatenate([np.zeros(0, np.int32), *[np.array(x, np.int32) for x in ids]])
        taken = table.take(pa.array(flat))
        ends = np.frombuffer(taken.buffers()[1], np.int32)[:len(flat) + 1]
        return flat, np.cumsum(counts), ends, taken.buffers()[2].to_pybytes() if len(flat) else b""

    def align(self, texts: pa.Array) -> list[pa.Array]:
        """Counts of tokens and groups, the groups in writing, and the numbers of the links, for each text."""
        texts = [text or "" for text in texts.to_pylist()]
        a, a_texts, a_ends, a_all = self.tokens([self.a.encode(" " + t) if t else [] for t in texts], self.a_bytes)
        b, b_texts, b_ends, b_all = self.tokens(self.b.encode(texts), self.b_bytes)
        stretches, groups = [], np.zeros(len(texts), np.int64)
        a_used, b_used = np.zeros(len(a), bool), np.zeros(len(b), bool)
        for k, text in enumerate(texts):
            a_from, a_to, b_from, b_to = a_texts[k], a_texts[k + 1], b_texts[k], b_texts[k + 1]
            whole = (" " + text).encode()
            if not text or a_all[a_ends[a_from]:a_ends[a_to]] != whole or b_all[b_ends[b_from]:b_ends[b_to]] != whole:
                continue
            own = common_ends(a_ends[a_from + 1:a_to + 1] - a_ends[a_from], b_ends[b_from + 1:b_to + 1] - b_ends[b_from])
            own = np.array(own, np.int64) + [a_from, b_from, 0]
            stretches.append(own)
            groups[k] = own[:, 2].sum()
            a_used[a_from:a_to] = b_used[b_from:b_to] = True
        a_starts, b_starts, lengths = np.concatenate([np.zeros((0, 3), np.int64), *stretches]).T
        a_last, b_last = expand(a_starts, lengths), expand(b_starts, lengths)
        numbers = np.searchsorted(self.links, a[a_last].astype(np.int64) * len(self.b.bytes) + b[b_last])
        counts = [np.diff(np.concatenate([[0], np.cumsum(used)])[ends]) for used, ends in ((a_used, a_texts), (b_used, b_texts))]
        ends = np.concatenate([[0], np.cumsum(groups)])
        return [*[pa.array(c, pa.int64()) for c in (*counts, groups)],
                self.write(a, b, a_used, b_used, a_last, b_last, counts[0] + counts[1], ends),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(numbers, pa.int32()))]

    def write(self, a: np.ndarray, b: np.ndarray, a_used: np.ndarray, b_used: np.ndarray, a_last: np.ndarray,
              b_last: np.ndarray, counts: np.ndarray, groups: np.ndarray) -> pa.Array:
        """Groups as ``a1,a2|b1;a3|b2,b3``: the ids of one group of both sides, group after group."""
        a_mark, b_mark = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        a_mark[a_last] = 1
        b_mark[b_last] = 2
        b_mark[b_last[groups[1:][np.diff(groups) > 0] - 1]] = 3
        a_codes, b_codes = (a + self.most * a_mark)[a_used], (b + self.most * b_mark)[b_used]
        # A token stands behind all tokens of its own side before it and those of the other side's earlier groups.
        a_ends, b_ends = np.flatnonzero(a_mark[a_used]) + 1, np.flatnonzero(b_mark[b_used]) + 1
        a_sizes, b_sizes = np.diff(a_ends, prepend=0), np.diff(b_ends, prepend=0)
        merged = np.empty(len(a_codes) + len(b_codes), np.int64)
        merged[np.arange(len(a_codes)) + np.repeat(b_ends - b_sizes, a_sizes)] = a_codes
        merged[np.arange(len(b_codes)) + np.repeat(a_ends, b_sizes)] = b_codes
        written = self.written.take(pa.array(merged))
        ends = np.frombuffer(written.buffers()[1], np.int32)[np.concatenate([[0], np.cumsum(counts)])]
        return pa.StringArray.from_buffers(len(counts), pa.py_buffer(ends), written.buffers()[2] or pa.py_buffer(b""))


ALIGNED = "n_a long, n_b long, n_groups long, groups string, links array<int>"


def align(documents: DataFrame, vocabulary: str, model: str, text: str = "text", keep: list[str] | None = None) -> tuple[DataFrame, np.ndarray]:
    """Every row with its alignment, and the keys (see ``possible_links``) that the numbers in ``links`` stand for.

    Side A reads a space and the text with a byte-level vocabulary, side B the
    text with a sentence-piece model, which puts the space there itself; both
    are paths on the machine that runs this. A text that is null or empty, or
    that one side can't give back byte for byte, has no tokens: its counts are
    0, ``groups`` is empty and so is ``links``. Columns named like the new
    ones are replaced; ``keep`` names those to return (all by default).
    """
    with open(vocabulary, encoding="utf-8") as file:
        spec = file.read()
    with open(model, "rb") as file:
        pieces = file.read()
    links = possible_links(ByteTokens(spec).bytes, PieceTokens(pieces).bytes)
    sent = documents.sparkSession.sparkContext.broadcast((spec, pieces, links))
    new = StructType.fromDDL(ALIGNED)
    names = {f.name for f in new}
    kept = [f for f in documents.schema if f.name.lower() not in names and (keep is None or f.name in keep)]
    schema = StructType([*kept, *new])
    source = "_text_to_align"

    def run(batches):
        aligner = Aligner(*sent.value)
        for part in text_slices(batches, source, SLICE):
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:-1], *aligner.align(part.column(source))], names=schema.names)

    rows = documents.withColumn(source, documents[text]).select(*[f"`{f.name}`" for f in kept], source)
    return rows.mapInArrow(run, schema), links


def rate_links(aligned: DataFrame, keys: np.ndarray, size: int) -> DataFrame:
    """Put ``n_best`` and ``count_sum`` in place of ``links``, from counts of each link over all rows.

    ``count_sum`` adds the counts of a row's links; ``n_best`` is how many of
    them no other link of the same B token outnumbers. ``size`` is the number
    of B tokens. There are only as many counts as the vocabularies allow.
    """
    counted = aligned.select(F.explode("links").alias("link")).groupBy("link").count().toPandas()
    counts = np.zeros(len(keys), np.int64)
    counts[counted["link"]] = counted["count"]
    most = np.zeros(size, np.int64)
    np.maximum.at(most, keys % size, counts)
    sent = aligned.sparkSession.sparkContext.broadcast((counts, counts == most[keys % size]))
    schema = StructType([*[f for f in aligned.schema if f.name not in ("links", "n_best", "count_sum")],
                         *StructType.fromDDL("n_best long, count_sum long")])

    def run(batches):
        for batch in batches:
            lists = batch.column("links")
            ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))])
            links = lists.flatten().to_numpy(zero_copy_only=False)
            sums = [np.diff(np.concatenate([[0], np.cumsum(values[links])])[ends]) for values in reversed(sent.value)]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(name) for name in schema.names[:-2]], *[pa.array(x, pa.int64()) for x in sums]],
                names=schema.names)

    return aligned.mapInArrow(run, schema)


def tokenizer_alignment(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Alignment of a byte-level and a sentence-piece vocabulary for every document, with a digest of the groups.

    The links of all documents are stored in the shared folder, so that no
    text is tokenised twice to count and to rate them.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    aligned, keys = align(documents, os.path.join(folder, BYTE_VOCABULARY), os.path.join(folder, PIECE_MODEL), keep=["doc_id"])
    path = storage_dir(spark, f"alignment/{uuid.uuid4().hex}")
    aligned.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
                   F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"),
                   "links").write.parquet(path)
    size = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_MODEL)).get_piece_size()
    return rate_links(spark.read.parquet(path), keys, size).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
