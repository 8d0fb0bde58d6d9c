import sys
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

sys.path.insert(0, str(Path(__file__).parent))
from rows import documents

from geoweave.llm import jobs, language, language_model, quality
from geoweave.llm.samples import sample_of_each

ODD = [None, "", " ", "...", "a", "É " * 50_000]


def test_quality_on_held_out_documents(spark, data_root):
    scores = jobs.document_quality(spark, f"{data_root}/sf0.1")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").select("doc_id", "quality")
    held = scores.where("held_out").join(labels, "doc_id").toPandas()
    assert (held.predicted == held.quality).mean() > 0.97
    assert held[held.quality == 1].predicted.mean() > 0.98


def test_quality_model_adds_pairs_and_handles_odd_texts(spark):
    draw = np.random.default_rng(1)
    rows = draw.random((4000, 3))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 1] > 0.5)).astype(float)
    model = quality.fit(rows, labels)
    assert (0, 1) in [(i, j) for i, j, _ in model.pairs]
    assert ((model.score(rows) > 0.5) == labels).mean() > 0.9
    docs = documents(spark, ODD)
    for one in (quality.fit(np.zeros((0, 16)), np.zeros(0)), quality.train(docs, docs.selectExpr("doc_id", "doc_id % 2 quality"))):
        scores = quality.with_scores(docs, one).collect()
        assert len(scores) == len(ODD) and all(0 <= r.score <= 1 for r in scores)
        assert quality.keep_good(docs, one, 0.0).count() == len(ODD)


def test_language_on_held_out_documents(spark, data_root):
    found = jobs.document_language(spark, f"{data_root}/sf0.1").where("held_out")
    truth = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "lang")
    held = found.join(truth, "doc_id").toPandas()
    assert (held.lang_pred == held.lang).mean() > 0.97


def test_language_of_odd_texts(spark):
    model = language.fit([b"the cat and the dog", b"le chat et le chien"] * 10, ["en", "fr"] * 10)
    got = [(r.lang_pred, r.score) for r in language.with_language(documents(spark, ODD), model).orderBy("doc_id").collect()]
    assert got[:4] == [("und", 0.0)] * 4
    assert all(name in ("en", "fr") and 0 < score <= 1 for name, score in got[4:])
    assert model.probabilities([b"the dog"])[0].argmax() == 0
    nothing = language.train(documents(spark, ODD).limit(0))
    assert {r.lang_pred for r in language.with_language(documents(spark, ODD), nothing).collect()} == {"und"}


def test_every_language_is_learned_however_many_there_are(spark):
    # Invented languages, each with letters of its own.
    rows = [(i, chr(0x4E00 + i % 450) * (3 + i % 7), f"l{i % 450}", "x") for i in range(450 * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    sample = sample_of_each(docs, "doc_id", "lang", 2000, 25).groupBy("lang").count().collect()
    assert len(sample) == 450 and {r["count"] for r in sample} == {25}


def test_languages_do_not_depend_on_neighbouring_texts():
    model = language.fit([b"the cat and the dog", b"le chat et le chien"] * 10, ["en", "fr"] * 10)
    texts = [b"ab", b"the dog", b"", b"a", b"le", b"the", b"ab", b""]
    alone = np.concatenate([model.probabilities([t]) for t in texts])
    for order in (np.arange(len(texts)), np.arange(len(texts))[::-1]):
        assert np.allclose(model.probabilities([texts[i] for i in order]), alone[order])


def words(text):
    return [*(text or "").lower().split(), "\n"]


class PlainModel:
    """The language model with plain dictionaries and exact counts."""

    def __init__(self, texts, common):
        found = [words(t) for t in texts]
        self.counts = Counter(w for t in found for w in t)
        self.pairs = Counter(pair for t in found for pair in zip(["\n", *t], t, strict=False))
        self.total = sum(self.counts.values())
        self.common = {w for w, n in self.counts.items() if n * common >= self.total}
        left = self.total - sum(self.counts[w] for w in self.common)
        self.others = (left + 0.5) / (len(self.counts) - len(self.common) + 1)

    def chance(self, before, word):
        expected = (self.counts[word] if word in self.common else self.others) / (self.total + 0.5)
        prior = language_model.PRIOR
        return (self.pairs[before, word] + prior * expected) / (self.counts[before] + prior)

    def score(self, text):
        found = words(text)
        return sum(np.log10(self.chance(*pair)) for pair in zip(["\n", *found], found, strict=False))


@pytest.mark.parametrize("common, part_bytes, stretch_tokens", [(1_000_000, 1 << 24, 500_000), (40, 100, 10)])
def test_scores_equal_a_plain_model(spark, common, part_bytes, stretch_tokens):
    texts = [None, "", "The cat the END", "the dog\x0bthe cat", "a b c d e f g", "the " * 500, "the cat", "the cat", "É " * 50_000]
    docs = documents(spark, texts)
    plain = PlainModel([t for i, t in enumerate(texts) if i != 4], common)
    found = language_model.score_texts(docs, docs.where("doc_id != 4"), common, part_bytes, stretch_tokens).collect()
    assert sorted(r.doc_id for r in found) == list(range(len(texts)))
    for r in found:
        said = words(texts[r.doc_id])
        base = sum(np.log10((plain.counts[w] + 0.5) / (plain.total + 0.5 * (len(plain.counts) + 1))) for w in said)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(said), sum(w in plain.counts for w in said), plain.total)
        assert r.base_score == pytest.approx(base)
        # Counts above 8 are quantised, to less than a twentieth.
        assert r.score == pytest.approx(plain.score(texts[r.doc_id]), abs=0.03 * len(said))


def test_probabilities_add_up_to_one(spark):
    draw = np.random.default_rng(7)
    texts = [" ".join(draw.choice(list("abcdefg"), 30, p=np.arange(1, 8) / 28)) for _ in range(40)]
    training = documents(spark, texts)
    # "?" stands for every word that was never seen. A text's end comes after its last word.
    following = [*"abcdefg?", ""]
    asked = [f"{before} {word}".strip() for before in "abg?" for word in following]
    score = [r.score for r in language_model.score_texts(documents(spark, asked), training).orderBy("doc_id").collect()]
    plain = PlainModel(texts, language_model.COMMON)
    for i, before in enumerate("abg?"):
        # Without the chances of the first word and of the end after the second.
        chances = [
            10 ** s / plain.chance("\n", before) / (plain.chance(word, "\n") if word else 1)
            for word, s in zip(following, score[i * 9 : i * 9 + 9], strict=True)
        ]
        assert sum(chances) == pytest.approx(1, abs=0.05)


def test_language_model_without_texts(spark):
    docs = documents(spark, ["a b", None])
    assert language_model.score_texts(docs.limit(0), docs).count() == 0
    unknown = language_model.score_texts(docs, docs.limit(0)).collect()
    assert len(unknown) == 2 and all(r.n_known == r.train_tokens == 0 and np.isfinite(r.score) for r in unknown)


def test_language_model_beats_single_words(spark, data_root):
    held = jobs.document_likelihood(spark, f"{data_root}/sf0.01").where("held_out").selectExpr("sum(score) s", "sum(base_score) b").first()
    assert held.s > held.b


def test_filter_returns_counts_within_a_level():
    keys, counts = np.arange(5000, dtype=np.uint64), np.arange(5000) % 700 + 1
    held = language_model.CountFilter.of(keys, counts)
    found = held.counts(keys)
    assert np.mean(np.abs(found / counts - 1) <= 0.05) > 0.98
    assert np.mean(found[counts <= 8] == counts[counts <= 8]) > 0.98
    assert np.mean(held.counts(keys + np.uint64(10_000)) > 0) < 0.02
