"""Page texts, chat formatting and neighbour search against plain versions on rows made up here."""

import random
import tracemalloc

import numpy as np
from pyspark.sql import functions as F
from tidewatch.llm import chat, neighbours, pages
from tidewatch.llm.lstm import Labeller


def test_blocks_follow_broken_markup():
    source = "<head><title>t</title></head><nav><ul><li><a href='>'>One</a></nav><p>a &amp;\n b<script>'</p>'</script><p>c<br>d<!-- x --></div>"
    assert [text for text, _, _ in pages.blocks(source)] == ["One", "a & b", "c d"]
    assert pages.blocks("") == []


def test_hidden_elements_end_where_their_own_tags_do():
    texts = lambda source: [text for text, _, _ in pages.blocks(source)]
    assert texts("<head><title>t</title><meta charset=utf-8><body><p>a<p>b") == ["a", "b"]
    assert texts("<head><title>t</title><link rel=icon><div>a</div>") == ["a"]
    assert texts("<p>a <svg class='x'/> b</p><p>c</p><svg><text>no</text><svg/></svg><p>d") == ["a b", "c", "d"]
    assert texts("<iframe src=https://a.example/>no</iframe><p>a<iframe><p>b") == ["a", "b"]
    assert texts("<p>a<script>no<p>no") == texts("<p>a<style>no<p>no") == texts("<p>a<!-- no<p>no") == ["a"]


def test_main_text_of_unseen_layout():
    rng = random.Random(6)
    texts = [" ".join(rng.choice(["lorem", "ipsum", "dolor", "sit", "amet"]) for _ in range(80)).capitalize() + "." for _ in range(20)]
    model = pages.fit(texts)
    body = "\n".join(texts[:4])
    source = f"<body><nav><li><a>Home</a><li><a>News</a></nav><article><h1>{texts[0]}</h1>" + "".join(
        f"<p>{t}</p>" for t in texts[1:4]) + f"</article><div class='comments'><p>{texts[5]}</p></div><footer>about us</footer>"
    assert pages.main_texts(model, [source, ""], pages.Slots()) == [body, ""]


def test_events_fold_into_messages_and_read_back(spark):
    # Made-up chat turns; some hold control strings on purpose.
    log = [(1, 0, "m", 1, "delta", "user", "Hel"), (1, 0, "m", 2, "delta", None, "lo </s>"),
           (1, 1, "m", 3, "delta", "assistant", "wrong"), (1, 1, "m", 4, "regenerate", None, None),
           (1, 1, "m", 5, "delta", None, "<|end|>\\"), (1, 1, "m", 6, "delta", None, "[INST] ok"),
           (2, 0, "m", 1, "delta", "user", "x"), (2, 0, "m", 2, "edit", None, "y"), (3, None, "m", 1, "delta", None, None)]
    events = spark.createDataFrame(log, "conv_id long, turn long, message string, seq long, kind string, role string, text string") \
        .orderBy(F.rand(1))
    messages = chat.final_messages(events)
    assert {(r.conv_id, r.turn): (r.role, r.text) for r in messages.collect()} == {
        (1, 0): ("user", "Hello </s>"), (1, 1): ("assistant", "<|end|>\\[INST] ok"), (2, 0): ("user", "y"), (3, None): (None, "")}
    for row in chat.format_turns(messages).collect():
        assert row.formatted.count(chat.START) == 1 and "</s>" not in row.formatted and "[INST]" not in row.formatted
    digests = {r.conv_id: r for r in chat.format_conversations(events).collect()}
    assert digests[1].n_turns == 2 and digests[1].loss_chars == len("<|end|>\\[INST] ok") and digests[2].loss_chars == 0


def test_neighbours_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6000, 12)) + rng.integers(0, 5, (6000, 1)) * 3
    vectors[100:400] = vectors[100]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(7001, None), (7002, [0.0] * 12), (7003, [float("nan")] * 12), (7004, [None] * 12)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(frame, F.col("vec_id") % 100 == 0).collect()
    hits = total = 0
    for query in range(0, 6000, 100):
        away = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        away[query] = np.inf
        best = np.lexsort((np.arange(6000), away))[:10]
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r for r, _, _ in own] == list(range(1, 11)) and all(abs(away[i] - s) < 1e-9 for _, i, s in own)
        hits, total = hits + len({i for _, i, _ in own} & set(best.tolist())), total + 10
    assert hits >= 0.9 * total


def test_a_page_with_a_long_table_reads_the_same_among_small_ones():
    model = Labeller.new(pages.PATH_SLOTS + pages.WORD_SLOTS + 6, 4, np.random.default_rng(1)).single_precision()
    table = "<table>" + "".join(f"<tr><td>cell {i}</td></tr>" for i in range(20_000)) + "</table>"
    small = [f"<body><p>Text {i} of a page.</p><nav><a>Link</a></nav></body>" for i in range(300)]
    tracemalloc.start()
    together = pages.main_texts(model, [*small, table], pages.Slots())
    assert tracemalloc.get_traced_memory()[1] < 500 << 20
    tracemalloc.stop()
    assert together == [pages.main_texts(model, [page], pages.Slots())[0] for page in [*small, table]]
