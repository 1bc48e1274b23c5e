"""Alignment of two tokenizers against a plain version, on made-up and odd texts."""

import collections
import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tidewatch.llm import alignment
from tidewatch.llm.tokens import byte_characters
from tokenizers import Tokenizer


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, alignment.BYTE_VOCABULARY), os.path.join(folder, alignment.PIECE_MODEL)


def plain_ends(tokens):
    return list(np.cumsum([len(t) for t in tokens]).tolist())


@pytest.fixture(scope="module")
def plain(files):
    """A function that gives (n_a, n_b, groups, links) of a text with one step per token."""
    first = Tokenizer.from_file(files[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=files[1])
    values = {c: i for i, c in enumerate(byte_characters())}

    def run(text):
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(values[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                   else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            return 0, 0, "", []
        shared = sorted({*plain_ends(a_bytes)} & {*plain_ends(b_bytes)})
        groups, links, i, j = [], [], 0, 0
        for end in shared:
            i_end, j_end = plain_ends(a_bytes).index(end) + 1, plain_ends(b_bytes).index(end) + 1
            groups.append(",".join(map(str, a[i:i_end])) + "|" + ",".join(map(str, b[j:j_end])))
            links.append((a[i_end - 1], b[j_end - 1]))
            i, j = i_end, j_end
        return len(a), len(b), ";".join(groups), links

    return run


def test_alignment_equals_a_plain_version(spark, files, plain):
    rng = random.Random(7)
    letters = "aeinrst  the un ▁éß中\U0001f642\n\t'1.,<|endoftext|><s><0x41>\x00"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(60))) for _ in range(300)]
    texts += [None, "", " ", "  two  spaces ", "▁", "<|endoftext|>", "</s>", "The unbelievable internationalisation. " * 40,
              "The same text.", "The same text.", "x" + " " * 30000 + "y"]
    rows = [*enumerate(texts), (5, texts[5]), (None, "no id")]
    frame = spark.createDataFrame(rows, "doc_id long, text string") \
        .withColumn("links", F.lit("clash")).withColumn("N_A", F.lit("clash")).withColumn("count_sum", F.lit("clash"))
    aligned, keys = alignment.align(frame, *files)
    found = aligned.drop("count_sum").collect()
    size = sentencepiece.SentencePieceProcessor(model_file=files[1]).get_piece_size()
    expected = [(i, *plain(text)) for i, text in rows]
    key = lambda r: (str(r[0]), r[1:3], r[3])
    assert sorted([(r.doc_id, r.n_a, r.n_b, r.groups, [divmod(int(keys[x]), size) for x in r.links]) for r in found], key=key) \
        == sorted(expected, key=key)
    assert all(r.n_groups == len(r.links) for r in found)

    counts = collections.Counter(link for *_, links in expected for link in links)
    most = collections.defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    rated = alignment.rate_links(aligned, keys, size).select("doc_id", "n_best", "count_sum", "groups").collect()
    assert sorted((str(r.doc_id), r.groups, r.n_best, r.count_sum) for r in rated) == sorted(
        (str(i), groups, sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links))
        for i, _, _, groups, links in expected)


def test_alignment_of_an_empty_table(spark, files):
    aligned, keys = alignment.align(spark.createDataFrame([], "doc_id long, text string"), *files)
    assert alignment.rate_links(aligned, keys, 32000).count() == 0


def test_common_ends_jump_long_stretches():
    rng = random.Random(3)
    for share in (0.5, 0.9, 0.999):
        ends = range(1, 3000)
        a = np.array([x for x in ends if rng.random() < share] + [3000], np.int32)
        b = np.array([x for x in ends if rng.random() < share] + [3000], np.int32)
        found = [(i + k, j + k) for i, j, n in alignment.common_ends(a, b) for k in range(n)]
        assert [a[i] for i, _ in found] == [b[j] for _, j in found] == sorted({*a.tolist()} & {*b.tolist()})


def test_document_alignment_reads_the_documents_table(spark, tmp_path, plain):
    texts = ["One text.", None, "Another text, a bit longer."]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in alignment.tokenizer_alignment(spark, str(tmp_path)).collect()}
    assert rows[1].groups_sha256 == "" and rows[1].n_links == 0
    for i in (0, 2):
        n_a, n_b, groups, links = plain(texts[i])
        import hashlib
        assert (rows[i].n_a, rows[i].n_b, rows[i].n_links) == (n_a, n_b, len(links))
        assert rows[i].groups_sha256 == hashlib.sha256(groups.encode()).hexdigest()
