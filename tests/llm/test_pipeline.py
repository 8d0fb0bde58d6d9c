import sys
from pathlib import Path

sys.path.insert(0, str(Path(__file__).parent))
from rows import documents, passage

import corpus_pipeline


def test_what_comes_out_of_the_whole_pipeline(spark, scratch):
    leaked, shared = passage(9000, 40), passage(8000, 60)
    texts = {
        0: passage(0, 80),
        1: passage(0, 80),  # an exact copy
        2: f"{passage(100, 70)} {leaked} {passage(200, 70)}",
        3: f"{passage(300, 90)}\n{shared}\n{passage(400, 90)}",
        4: f"{passage(500, 90)}\n{shared}\n{passage(600, 90)}",
        5: None,
        6: "",
    }
    docs = documents(spark, list(texts.values()))
    docs.unionByName(docs.limit(1)).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = {}
    for row in sorted(corpus_pipeline.run(spark, scratch).collect(), key=lambda r: (r.doc_id, r.text_start)):
        assert row.text_start == len(found.get(row.doc_id, b""))
        found[row.doc_id] = found.get(row.doc_id, b"") + bytes(row.bytes)
    # The copy, the leak and the second text without words are gone, and the shared line stays once.
    assert set(found) == {0, 3, 4, 5}
    assert found[0].decode() == texts[0] and found[3].decode() == texts[3] and found[5] == b""
    assert found[4].decode().split() == [*passage(500, 90).split(), *passage(600, 90).split()]
