"""Training samples keep the share of each label, whatever its documents have in common."""

import random

from tidewatch.llm.samples import per_class_sample


def test_shared_headers_are_no_copies_and_copies_are_replaced(spark):
    # Made-up documents: all have the same first and last line; thirty of each label are near copies of one text.
    rng = random.Random(5)
    prose = lambda n: " ".join("".join(rng.choice("abdefiklmnorstu") for _ in range(5)) for _ in range(n))
    header, footer = prose(12), prose(12)
    rows = []
    for label in (0, 1):
        base = prose(150)
        bodies = [prose(150) for _ in range(60)] + [f"{base} copy{i}" for i in range(30)] + [base] * 30
        rows += [(len(rows) + i, f"{header}\n{body}\n{footer}", label) for i, body in enumerate(bodies)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = per_class_sample(documents, "toxic", "doc_id", 40)
    assert [y for _, y in got] == [0] * 40 + [1] * 40
    everything = per_class_sample(documents, "toxic", "doc_id", 100)
    assert [y for _, y in everything] == [0] * 61 + [1] * 61
