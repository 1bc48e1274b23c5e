"""Main text of web pages from a recurrent labeller over their blocks.

A page is cut into blocks of text. Each block becomes a vector of its tag
path, its words and its shape, and a bidirectional LSTM reads all blocks of
the page, in both directions, before it says which ones are main text.
"""

from __future__ import annotations

import html
import random
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.arrow import add_columns
from tidewatch.llm.layouts import page
from tidewatch.llm.lstm import Labeller, predict, train

PATH_SLOTS, WORD_SLOTS = 96, 24
UNITS = 16
TRAINING_PAGES = 2000
TRAINING_TEXTS = 200
# Pages read together.
TOGETHER = 256
# Places for blocks in such a group: its pages times the blocks of the longest. A longer page forms a group of its own.
MOST_PLACES = 16_384
# Longer pages are not drawn for training; every page is read whole.
LONGEST_TRAINING_PAGE = 20_000

# Comments, scripts and styles (these run to the end of the page if nothing closes them), other tags, declarations.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style)\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>"
    r"|<[!?/][^>]*>", re.DOTALL | re.IGNORECASE)
# Other elements without readable text; only what stands before their own closing tag belongs to them.
HIDDEN = {"noscript", "template", "textarea", "select", "svg", "iframe", "title"}
HIDDEN_TAG = re.compile(rf"""<(/?)({'|'.join(sorted(HIDDEN))})(?=[\s/>])((?:"[^"]*"|'[^']*'|[^'">])*)>""", re.IGNORECASE)
# A slash at the end of an unquoted value, as of an address, belongs to the value.
CLOSED_ITSELF = re.compile(r"(?:^|[\s\"'])/\Z")
NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
NAME_PART = re.compile(r"[a-z]+")
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark",
          "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "br", "input"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that end where the next of their kind begins.
ENDS_ITSELF = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}


def hidden_ends(source: str) -> dict[int, int]:
    """Where each hidden element ends, by the place where it starts; those never closed are left out."""
    ends: dict[int, int] = {}
    opened: dict[str, list[int]] = {}
    for match in HIDDEN_TAG.finditer(source):
        places = opened.setdefault(match[2].lower(), [])
        if match[1]:
            if places:
                ends[places.pop()] = match.end()
        elif not CLOSED_ITSELF.search(match[3]):
            places.append(match.start())
    return ends


def blocks(source: str) -> list[tuple[str, tuple[str, ...], int]]:
    """(text, names of the open elements, characters in links) of each block, in page order.

    Character references are decoded and white space becomes single spaces.
    Elements left open end with the element around them. A head needs no
    closing tag: all that it may hold is without readable text anyway.
    """
    out: list[tuple[str, tuple[str, ...], int]] = []
    opened: list[tuple[str, tuple[str, ...]]] = []
    pieces: list[str] = []
    linked = 0
    at = 0
    ends: dict[int, int] | None = None

    def finish() -> None:
        nonlocal pieces, linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            out.append((text, tuple(n for _, names in opened for n in names), linked))
        pieces, linked = [], 0

    while match := MARKUP.search(source, at):
        if match.start() > at:
            pieces.append(source[at:match.start()])
            if any(tag == "a" for tag, _ in opened[-3:]):
                linked += match.start() - at
        at = match.end()
        if match[3] is None:
            continue
        tag = match[3].lower()
        if tag in HIDDEN and not match[2]:
            ends = hidden_ends(source) if ends is None else ends
            at = ends.get(match.start(), at)
            continue
        if tag == "br":
            pieces.append(" ")
        if tag not in INLINE:
            finish()
        if match[2]:
            for i in range(len(opened) - 1, -1, -1):
                if opened[i][0] == tag:
                    del opened[i:]
                    break
        elif tag not in VOID and tag != "head" and not match[4].endswith("/"):
            if tag in ENDS_ITSELF:
                for i in range(len(opened) - 1, -1, -1):
                    if opened[i][0] == tag:
                        del opened[i:]
                        break
                    if opened[i][0] not in INLINE:
                        break
            names = [f"<{tag}"]
            for found in NAMES.finditer(match[4]) if match[4] else ():
                names += [f"<.{part}" for part in NAME_PART.findall((found[1] or found[2] or found[3] or "").lower())]
            opened.append((tag, tuple(names)))
    pieces.append(source[at:])
    finish()
    return out


class Slots(dict):
    """Where names and words go in a block's vector; hashed when first met."""

    def __missing__(self, name: str) -> int:
        if len(self) > 500_000:
            self.clear()
        # Names of elements begin with "<", which no word of a page's text is taken for in practice.
        slot = zlib.crc32(name[1:].encode()) % PATH_SLOTS if name[0] == "<" else \
            PATH_SLOTS + zlib.crc32(name.lower().encode()) % WORD_SLOTS
        self[name] = slot
        return slot


def describe(found: list[tuple[str, tuple[str, ...], int]], slots: Slots) -> np.ndarray:
    """One vector for each block."""
    width = PATH_SLOTS + WORD_SLOTS
    places: list[int] = []
    counts = []
    shapes = []
    for text, names, linked in found:
        words = text.split(" ")
        places += map(slots.__getitem__, names)
        places += map(slots.__getitem__, words)
        counts.append(len(names) + len(words))
        shapes.append((len(words), linked / len(text), text[-1] in ".!?…", text[0].isupper(),
                       "©" in text or "|" in text or "»" in text, len(names) / 10))
    rows = np.repeat(np.arange(len(found)) * width, counts)
    out = np.zeros((len(found), width + 6), np.float32)
    out[:, :width] = np.bincount(rows + places, minlength=len(found) * width).reshape(-1, width)
    out[:, width:] = shapes
    out[:, PATH_SLOTS:width] /= out[:, width:width + 1]
    np.minimum(out[:, :PATH_SLOTS], 1, out=out[:, :PATH_SLOTS])
    out[:, width] = np.log1p(out[:, width]) / 4
    np.minimum(out[:, width + 1], 1, out=out[:, width + 1])
    return out


def sequences(vectors: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Stack pages as time x page x features, with a mask of the places that hold a block."""
    lengths = np.array([len(v) for v in vectors])
    items = np.zeros((int(lengths.max()), len(vectors), vectors[0].shape[1]), np.float32)
    for i, v in enumerate(vectors):
        items[:len(v), i] = v
    return items, np.arange(len(items))[:, None] < lengths


def fit(texts: list[str], pages: int = TRAINING_PAGES, passes: int = 6) -> Labeller:
    """Train on generated layouts filled with the given texts."""
    rng = random.Random(3)
    slots = Slots()
    examples = []
    for _ in range(pages):
        parts = page(texts or ["text"], rng)
        found = blocks("".join(p for p, _ in parts))
        # A piece of markup holds one block at most, so labels follow in order.
        labels = [label for markup, label in parts if blocks(markup)]
        if found and len(found) == len(labels):
            examples.append((describe(found, slots), np.array(labels, float)))
    examples.sort(key=lambda e: len(e[0]))
    batches = []
    for start in range(0, len(examples), 48):
        items, inside = sequences([e[0] for e in examples[start:start + 48]])
        wanted = np.zeros(inside.shape)
        for i, (_, labels) in enumerate(examples[start:start + 48]):
            wanted[:len(labels), i] = labels
        batches.append((items, inside, wanted))
    rng.shuffle(batches)
    model = Labeller.new(PATH_SLOTS + WORD_SLOTS + 6, UNITS, np.random.default_rng(3))
    train(model, batches, passes)
    return model.single_precision()


def main_texts(model: Labeller, sources: list[str], slots: Slots) -> list[str]:
    """Main text of each page: its blocks labelled so, joined by line feeds."""
    found = [blocks(s) for s in sources]
    order = sorted((i for i, f in enumerate(found) if f), key=lambda i: len(found[i]))
    out = [""] * len(sources)
    while order:
        # From the longest page on, so that few pages are padded to a long one.
        size = min(TOGETHER, max(1, MOST_PLACES // len(found[order[-1]])))
        group, order = order[-size:], order[:-size]
        chances = predict(model, *sequences([describe(found[i], slots) for i in group]))
        for column, i in enumerate(group):
            out[i] = "\n".join(text for (text, _, _), chance in zip(found[i], chances[:, column]) if chance >= 0.5)
    return out


def extract_main_text(pages: DataFrame, model: Labeller, source: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Add ``text``, the main text of each whole page, to every row.

    A null, empty or text-free page has an empty text. A column named
    ``text`` is replaced.
    """
    sent = pages.sparkSession.sparkContext.broadcast(model)     # weights of a fixed size
    slots = Slots()
    return add_columns(pages, source, "text string", lambda sources: [
        pa.array(main_texts(sent.value, sources.to_pylist(), slots), pa.string())], keep, most=4 << 20)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    draw = F.xxhash64("page_id", "html").alias("draw")
    usable = pages.where(F.length("html") <= LONGEST_TRAINING_PAGE)
    # Hashes are ranked alone, so that only the pages drawn leave their tasks.
    drawn = usable.join(F.broadcast(usable.select(draw).orderBy("draw").limit(TRAINING_TEXTS)), draw == F.col("draw"), "left_semi").select("html", draw)
    texts = [text for row in sorted(drawn.collect(), key=lambda r: r["draw"])[:TRAINING_TEXTS] for text, _, _ in blocks(row["html"])]
    return extract_main_text(pages, fit(texts), keep=["page_id", "url"]) \
        .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
