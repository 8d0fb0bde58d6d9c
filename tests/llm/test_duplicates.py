import random
import sys
from collections import Counter
from pathlib import Path

import pytest
import xxhash
from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).parent))
from rows import documents, passage

from geoweave.llm import repeats, simhash
from geoweave.operators.components import connected_components


def slow_fingerprint(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text).split()]
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reachable(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


@pytest.mark.parametrize("text", ["", " \n", "One", "Two words", "A b C", "é É a\tb\x0bc " * 40])
def test_fingerprint(text):
    assert simhash.fingerprint(text.encode()) == slow_fingerprint(text)


def test_groups_equal_brute_force(spark):
    draw = random.Random(3)
    base = passage(0, 400).split()
    texts = [None, "", "  ", "one", "one", passage(1000, 30)]
    for _ in range(40):
        words = list(base)
        for _ in range(draw.randrange(12)):
            words[draw.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    docs = documents(spark, texts)
    got = {r.doc_id: r for r in simhash.near_duplicates(docs.unionByName(docs.limit(3))).collect()}
    prints = {i: slow_fingerprint(t or "") for i, t in enumerate(texts)}
    want = reachable(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {i: r.component_id for i, r in got.items()} == want
    assert all(int(r.fingerprint, 16) == prints[i] and len(r.fingerprint) == 16 for i, r in got.items())
    kept = simhash.keep_one_of_each_group(docs.unionByName(docs.limit(3)))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_different_texts_under_one_id_stay(spark):
    first, second, third = passage(0, 50), passage(100, 50), passage(200, 50)
    rows = [(1, first), (2, second), (2, third), (2, third), (3, second), (4, first), (None, first)]
    kept = simhash.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, first), (2, second), (2, third), (None, first)])
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def test_crowded_shards_lose_no_link(spark):
    draw = random.Random(5)
    centre = draw.getrandbits(64)
    prints = sorted({centre ^ sum(1 << draw.randrange(64) for _ in range(2)) for _ in range(150)} | {draw.getrandbits(64) for _ in range(50)})
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    distinct = spark.createDataFrame(list(zip(signed, range(len(prints)))), "bits long, node long")
    for limit in (4, 1000):
        found = connected_components(simhash.links(distinct, 3, limit), "left", "right").collect()
        want = reachable(range(len(prints)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
        assert {r.node: r.root for r in found} == {n: r for n, r in want.items() if n != r}


def test_components_of_chains_and_nothing(spark):
    chain = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {(r.node, r.root) for r in connected_components(chain, "a", "b").collect()} == {(i, 0) for i in range(1, 60)}
    assert connected_components(chain.limit(0), "a", "b").count() == 0


def test_repeated_passages(spark):
    shared = passage(0, 60)
    texts = [
        f"{passage(1000, 30)} {shared} {passage(2000, 30)}",
        f"é {passage(3000, 30)}\n{shared.upper()}  {passage(4000, 30)}",
        shared.replace(" ", "\n"),
        passage(5000, 100),
        None,
        "",
        f"{passage(6000, 50)} and {passage(6000, 50)}",
    ]
    docs = documents(spark, texts).withColumn("removed", F.lit("own"))
    got = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    for i in (0, 3, 4, 5):
        assert (got[i].text, got[i].removed) == (texts[i], [])
    for i in (1, 2, 6):
        assert sum(s.end - s.start for s in got[i].removed) > 30 * 4
        rest, at = "", 0
        for span in got[i].removed:
            rest, at = rest + texts[i][at : span.start], span.end
        assert got[i].text == rest + texts[i][at:]
    # At most seven words at either end of a repeated passage may stay.
    assert len(got[1].text.split()) <= 1 + 60 + 14 and passage(3000, 30) in got[1].text and passage(4000, 30) in got[1].text
    assert repeats.remove_repeats(docs.limit(0)).count() == 0
    assert repeats.remove_repeats(documents(spark, texts), None).columns == documents(spark, texts).columns


def test_repeated_texts_and_lines_go_as_a_whole(spark):
    line, other = passage(0, 33), passage(100, 90)
    texts = [other, f"{passage(300, 5)}\n{line}\n", f"{passage(400, 5)}\n{line} \n{passage(500, 5)}", f" {other.upper()}", other]
    got = {r.doc_id: r.text for r in repeats.remove_repeats(documents(spark, texts)).collect()}
    assert (got[0], got[1]) == (texts[0], texts[1])
    assert got[2].split() == [*passage(400, 5).split(), *passage(500, 5).split()]
    assert got[3].split() == got[4].split() == []


def test_short_repeated_lines_and_texts_go_as_a_whole(spark):
    line, text = passage(0, 9), f"{passage(50, 4)}\n{passage(60, 5)}"
    texts = [
        f"{passage(100, 40)}\n{line}\n{passage(200, 3)}",
        f"{passage(300, 3)}\n {line.upper()} \n{passage(400, 40)}\n{line}",
        text,
        text.replace("\n", " "),
        f"{passage(500, 3)} {line}",
        "one",
        "One\n",
        f"{passage(600, 2)}\ntwo\ntwo",
    ]
    got = {r.doc_id: r for r in repeats.remove_repeats(documents(spark, texts)).collect()}
    for i in (0, 2, 4, 5):
        assert (got[i].text, got[i].removed) == (texts[i], [])
    assert got[1].text.split() == [*passage(300, 3).split(), *passage(400, 40).split()]
    assert (got[3].text, got[6].text, got[7].text) == ("", "", f"{passage(600, 2)}\ntwo\n")
