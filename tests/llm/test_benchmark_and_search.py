import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from geoweave.llm import decontaminate, topk

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def slow_matches(text, items):
    words = WORD.findall((text or "").lower())
    hit, found = set(), set()
    for item, passage in items:
        sought = WORD.findall((passage or "").lower())
        size = min(10, len(sought))
        windows = {tuple(sought[i : i + size]) for i in range(len(sought) - size + 1)} if sought else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item))
    return len(words), len(hit), found


@pytest.mark.parametrize("block_words", [250_000, 25])
def test_matches_equal_brute_force(spark, block_words):
    draw = random.Random(1)
    # Few different words, so that passages also overlap and repeat.
    say = lambda n: " ".join(draw.choice(["Ab", "c,", "9é", "the"]) for _ in range(n))
    items = [(1, say(14)), (2, say(30)), (3, "Ab c"), (4, None), (5, " - "), (6, say(14))]
    items.append((7, items[1][1]))
    texts = [None, "", "-", "ab", "x AB; c x", *(say(n) for n in (5, 40, 400, 3000)), f"q {items[1][1]} q {items[0][1]}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("matches", F.lit(0))
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.benchmark_matches(docs, bench, block_words=block_words)
    got = {r.doc_id: r for r in found.withColumn("hit", decontaminate.hit_words()).collect()}
    clean = set()
    for i, text in enumerate(texts):
        want = slow_matches(text, items)
        assert (got[i].n_words, got[i].hit, {m.item_id for m in got[i].matches}) == want
        clean |= set() if want[1] else {i}
    kept = decontaminate.remove_contaminated(docs, bench, block_words=block_words)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == clean
    assert decontaminate.benchmark_matches(docs, bench.limit(0)).where("size(matches) > 0").count() == 0
    assert decontaminate.benchmark_matches(docs.limit(0), bench).count() == 0


def test_a_long_copy_is_one_match(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(1, f"a b {text} c")], "doc_id long, text string")
    (match,) = decontaminate.benchmark_matches(docs, spark.createDataFrame([(7, text)], "item_id long, text string")).first().matches
    assert tuple(match) == ("7", 0, 2, 50)


def test_top_inner_products_are_exact(spark):
    draw = np.random.default_rng(2)
    vectors = [(int(i), v) for i, v in enumerate(draw.normal(0, 0.3, (300, 7)).round(1).tolist())]
    vectors[50] = (50, vectors[49][1])
    odd = [(1000, None), (1001, [None] * 7), (1002, [float("nan")] * 7), (1003, [float("inf")] * 7)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>").withColumn("rank", F.lit("own"))
    rows = np.floor(256 * np.array([v for _, v in vectors])).astype(int)
    want = []
    for q in range(0, 300, 50):
        scores = rows @ rows[q]
        order = [i for i in np.lexsort([np.arange(300), -scores]) if i != q][:5]
        want += [(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(order)]
    for block, shard in ((4096, 8192), (2, 40)):
        got = topk.top_inner_products(table, table.where("vec_id % 50 = 0"), block_queries=block, shard_vectors=shard)
        assert sorted(map(tuple, got.collect())) == want
    few = topk.top_inner_products(table.where("vec_id < 3"), table.where("vec_id < 3"))
    assert few.count() == 6
    assert topk.top_inner_products(table.limit(0), table).count() == 0
    assert topk.top_inner_products(table, table.limit(0)).count() == 0


def test_enormous_components_take_part(spark):
    rows = [(0, [1.0, 0.5]), (1, [3e5, -1.0]), (2, [-3e38, 1.0]), (3, [0.25]), (4, [1.0, 0.5]), (4, [1.0, 0.5])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    whole = {i: [int(256 * np.float64(np.float32(x))) for x in v] for i, v in rows}
    want = []
    for q in (0, 1, 2):
        scores = [(max(-topk.LARGEST_LONG, min(topk.LARGEST_LONG, sum(a * b for a, b in zip(whole[q], whole[i], strict=False)))), i) for i, _ in rows if i != q]
        best = sorted(scores, key=lambda s: (-s[0], s[1]))[:3]
        want += [(q, rank + 1, i, score) for rank, (score, i) in enumerate(best)]
    assert sorted(map(tuple, topk.top_inner_products(table, table.where("vec_id < 3"), k=3).collect())) == want
