"""Find secrets in documents through a trigram index, with DataFrame functions only.

Each rule's pattern gives a Boolean query over trigrams that any match must
hold. Postings of these trigrams are intersected to find candidate documents,
and only those are searched with the pattern. A rule without a mandatory
trigram searches every document.
"""

from __future__ import annotations

from re import _constants as op
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# (kind, pattern, group whose length counts, least length); matches that are too short are dropped.
RULES = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    # A run of 24 or more; shorter runs would be dropped.
    ("hex", r"[0-9a-f]{24,}", 0, 24),
    ("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 0),
    ("code_host", r"ghp_[A-Za-z0-9]{36,}", 0, 40),
    ("chat_bot", r"xox[abprs]-[0-9A-Za-z-]{10,}", 0, 15),
]
BASE_KINDS = ("assign", "access", "hex")
GAP = "\0"
SPANS = "array<struct<start:int,end:int,kind:string,counted:int>>"


def literal_texts(parsed) -> set[str]:
    """Lower-case texts that a match can hold, with a gap where anything may stand."""
    texts = {""}
    for kind, value in parsed:
        if kind is op.LITERAL:
            more = {chr(value).lower()}
        elif kind is op.SUBPATTERN:
            more = literal_texts(value[3])
        elif kind is op.BRANCH:
            more = set().union(*map(literal_texts, value[1]))
        elif kind is op.MAX_REPEAT and value[:2] == (0, 1):
            more = {"", *literal_texts(value[2])}
        elif kind is op.MAX_REPEAT and value[0] > 0:
            more = {text * min(value[0], 3) + GAP for text in literal_texts(value[2])}
        elif kind is op.AT:
            more = {""}
        else:
            more = {GAP}
        texts = {a + b for a in texts for b in more}
    return texts


def trigram_query(pattern: str) -> list[list[str]] | None:
    """Trigrams that a match must hold: any of the lists, all trigrams of it. None if a match may hold none."""
    clauses = {frozenset(part[i:i + 3] for part in text.split(GAP) for i in range(len(part) - 2))
               for text in literal_texts(regex_parser.parse(pattern))}
    if frozenset() in clauses:
        return None
    return sorted(sorted(c) for c in clauses if not any(other < c for other in clauses))


def candidates(documents: DataFrame, key: str, text: str, queries: dict[str, list[list[str]]]) -> DataFrame:
    """Documents that satisfy a rule's trigram query: ``_key`` and the kinds in ``_kinds``."""
    trigrams = sorted({t for clauses in queries.values() for clause in clauses for t in clause})
    folded = documents.select(F.col(key).alias("_key"), F.lower(text).alias("_text"))
    postings = folded.select("_key", F.explode(F.array_compact(F.array(*[
        F.when(F.contains("_text", F.lit(t)), F.lit(t)) for t in trigrams]))).alias("trigram"))
    found = postings.groupBy("_key").agg(F.collect_set("trigram").alias("found"))
    satisfied = [F.when(F.exists(
        F.array(*[F.array(*map(F.lit, clause)) for clause in clauses]),
        lambda clause: F.size(F.array_except(clause, F.col("found"))) == 0), F.lit(kind))
        for kind, clauses in queries.items()]
    return found.select("_key", F.array_compact(F.array(*satisfied)).alias("_kinds")).where(F.size("_kinds") > 0)


def matches(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Spans of a pattern's matches: leftmost, not overlapping, without those that are too short.

    Places follow from the lengths of the matches and of the text between them.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("match"), counted.alias("counted"))
    placed = F.aggregate(
        F.filter(parts, lambda p: p["match"].isNotNull()),
        F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")),
        lambda done, p: F.struct(
            (done["at"] + F.length(p["gap"]) + F.length(p["match"])).alias("at"),
            F.concat(done["spans"], F.array(F.struct(
                (done["at"] + F.length(p["gap"])).alias("start"),
                (done["at"] + F.length(p["gap"]) + F.length(p["match"])).alias("end"),
                F.lit(kind).alias("kind"), F.length(p["counted"]).alias("counted")))).cast(SPANS).alias("spans")))
    return F.when(text.rlike(pattern), F.filter(placed["spans"], lambda s: s["counted"] >= least)) \
        .otherwise(F.array().cast(SPANS))


def find_secrets(documents: DataFrame, key: str = "doc_id", text: str = "text",
                 rules: list[tuple[str, str, int, int]] = RULES) -> DataFrame:
    """Add ``secrets`` to every row: spans (start, end, kind) in code points, by start, then in the order of the rules.

    A null text has none. Rows with the same key share candidates, which
    costs a search at most. A column named ``secrets`` is replaced.
    """
    queries = {kind: trigram_query(pattern) for kind, pattern, _, _ in rules}
    indexed = {kind: query for kind, query in queries.items() if query}
    found = candidates(documents, key, text, indexed)
    joined = documents.drop("secrets").join(found, documents[key].eqNullSafe(found["_key"]), "left")
    searched = F.coalesce(F.col(text), F.lit(""))
    spans = []
    for place, (kind, pattern, group, least) in enumerate(rules):
        own = matches(searched, kind, pattern, group, least)
        if kind in indexed:
            own = F.when(F.array_contains("_kinds", kind), own).otherwise(F.array().cast(SPANS))
        spans.append(F.transform(own, lambda s, place=place: F.struct(
            s["start"].alias("start"), F.lit(place).alias("place"), s["end"].alias("end"), s["kind"].alias("kind"))))
    ordered = F.array_sort(F.concat(*spans))
    return joined.withColumn("secrets", F.transform(ordered, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))).drop("_key", "_kinds")


def redact(found: DataFrame, text: str = "text") -> DataFrame:
    """Put ``[kind]`` in place of each secret (of overlapping ones, the first) and drop ``secrets``."""
    done = F.aggregate(
        "secrets", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")),
        lambda done, s: F.when(s["start"] < done["at"], F.struct(
            F.greatest(done["at"], s["end"]).alias("at"), done["text"].alias("text"))).otherwise(F.struct(
                s["end"].alias("at"), F.concat(
                    done["text"], F.substring(F.col(text), done["at"] + 1, s["start"] - done["at"]),
                    F.lit("["), s["kind"], F.lit("]")).alias("text"))))
    clean = F.concat(done["text"], F.substring(F.col(text), done["at"] + 1, F.length(text)))
    return found.withColumn(text, F.when(F.size("secrets") > 0, clean).otherwise(F.col(text))).drop("secrets")


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of every document: counts of the basic kinds, a digest of their spans, and all spans."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    found = find_secrets(documents).select("doc_id", "secrets")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
