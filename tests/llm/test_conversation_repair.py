import hashlib
import itertools
import random
import re

import pytest

from geoweave.llm.conversation_repair import BLANK, CUT_OFF, DUPLICATE, SOUND, cheapest_edits, diagnose, repair, repair_digests

SCHEMA = "conv_id long, turn int, role string, text string, cost string"


def slow_edits(initials, faults):
    """Try every choice of edits, with up to two insertions in each gap."""
    gaps = [("", "")] + [("I" * len(roles), roles) for roles in ("u", "a", "ua", "au")]
    best = None
    turns = []
    for initial, fault in zip(initials, faults, strict=True):
        extra = 5 * (fault == CUT_OFF)
        choices = [(2, "D", "")]
        if fault in (SOUND, CUT_OFF):
            choices += [(extra, "K", initial), (extra + 1, "R", "u"), (extra + 1, "R", "a")]
        turns.append(choices)
    for chosen in itertools.product(*turns):
        for inserted in itertools.product(gaps, repeat=len(turns) + 1):
            roles = inserted[0][1] + "".join(c[2] + g[1] for c, g in zip(chosen, inserted[1:], strict=True))
            if re.fullmatch("(s?(ua)+)?", roles):
                audit = inserted[0][0] + "".join(c[1] + g[0] for c, g in zip(chosen, inserted[1:], strict=True))
                cost = sum(c[0] for c in chosen) + 5 * audit.count("I")
                best = min(best or (cost, audit), (cost, audit))
    return best


def test_cheapest_edits_equal_all_choices():
    draw = random.Random(3)
    for _ in range(60):
        n = draw.randrange(4)
        initials = "".join(draw.choice("suaux ") for _ in range(n))
        faults = bytes(draw.choice([SOUND, SOUND, BLANK, DUPLICATE, CUT_OFF]) for _ in range(n))
        assert cheapest_edits(initials, faults) == slow_edits(initials, faults), (initials, faults)


def test_insertions_pay_where_turns_are_many():
    # Deleting or relabelling would cost more than one more answer.
    assert cheapest_edits("ua" * 3 + "u" + "ua" * 5, bytes(17)) == (2, "KKKKKKDKKKKKKKKKK")
    assert cheapest_edits("u", bytes([CUT_OFF])) == (2, "D")
    assert cheapest_edits("sau" * 40, bytes(120))[0] > 0


def report(spark, rows):
    """Diagnosis, repaired turns and digests by conversation."""
    conversations = spark.createDataFrame(rows, SCHEMA)
    found = diagnose(conversations)
    digests = {r.conv_id: r.asDict() for r in repair_digests(conversations, found).collect()}
    turns = {}
    for r in repair(conversations, found).orderBy("conv_id", "position").collect():
        turns.setdefault(r.conv_id, []).append((r.edit, r.role, r.text))
    for conv_id, row in digests.items():
        said = "\n".join(f"{role}:{text}" for _, role, text in turns.get(conv_id, []))
        assert row["repaired_sha256"] == hashlib.sha256(said.encode()).hexdigest()
    return digests, turns


def test_faults_gaps_and_repairs(spark):
    # Made-up chat turns, some of them broken on purpose.
    rows = [
        (1, 1, "user", "Hi.", "x"),
        (1, 2, "assistant", "Yes!", "x"),
        (2, 5, "assistant", "Out of place.", None),
        (2, 1, "system", "Be kind. ", None),
        (2, 2, "user", "Why?", None),
        (2, 2, "user", "Why?", None),
        (2, 3, None, None, None),
        (None, None, "user", "\t\n", None),
        (None, None, "robot", "I stop in the mid", None),
        (3, None, "user", "One.", None),
        (3, None, "user", "Two.", None),
    ]
    digests, turns = report(spark, rows)
    assert turns[1] == [("K", "user", "Hi."), ("K", "assistant", "Yes!")]
    assert [digests[1][c] for c in ("gaps", "illegal", "cost", "audit")] == [0, 0, 0, "KK"]
    assert turns[2] == [("K", "system", "Be kind. "), ("K", "user", "Why?"), ("K", "assistant", "Out of place.")]
    assert digests[2] | {"repaired_sha256": ""} == {
        "conv_id": 2, "gaps": 1, "blank": 1, "duplicate": 1, "truncated": 0, "illegal": 3, "cost": 4, "audit": "KKDDK", "repaired_sha256": "",
    }
    assert None not in turns and digests[None]["audit"] == "DD" and digests[None]["truncated"] == 1
    assert digests[3]["gaps"] == 0 and digests[3]["audit"] == "KR"


def test_no_conversations(spark):
    assert report(spark, []) == ({}, {})


@pytest.mark.parametrize("batch_rows", [7, 10_000])
def test_long_conversation_over_many_batches(spark, batch_rows):
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        rows = [(c, i, ("user", "assistant")[i % 2], f"{c} {i}.", None) for c in range(3) for i in range(2 + 1500 * (c == 1))]
        digests, turns = report(spark, rows)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert digests[1]["audit"] == "K" * 1502 and digests[2]["audit"] == "KK"
    assert [len(turns[c]) for c in range(3)] == [2, 1502, 2]
