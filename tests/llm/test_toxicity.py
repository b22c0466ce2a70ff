"""Toxic passages over small invented texts; the insults are made up for the test."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from wardbook.llm import corpus, toxicity


def brute_force_passages(scores):
    """Maximal scoring segments by their definition: take the best segment, then both sides."""
    def inside(a, b):
        spans = [(sum(scores[i:j]), i - j, -i) for i, j in combinations(range(a, b + 1), 2)]
        if not spans or max(spans)[0] <= 0:
            return []
        best, size, start = max(spans, key=lambda s: (s[0], s[1]))
        i = -start
        return [*inside(a, i), (i, i - size - 1, best), *inside(i - size, b)]

    return inside(0, len(scores))


def test_maximal_passages_equal_brute_force():
    draw = random.Random(1)
    for _ in range(300):
        n = draw.randint(0, 14)
        hits = sorted(draw.sample(range(n), draw.randint(0, n)))
        gains = [draw.choice([0.7, 1.3, 2.9, 0.2]) for _ in hits]
        scores = [-0.41] * n
        for i, gain in zip(hits, gains, strict=True):
            scores[i] += gain
        found = toxicity.maximal_passages(hits, gains, 0.41)
        assert [f[:2] for f in found] == [e[:2] for e in brute_force_passages(scores)]
        assert all(abs(f[2] - e[2]) < 1e-9 for f, e in zip(found, brute_force_passages(scores), strict=True))


@pytest.fixture(scope="module")
def labelled():
    draw = random.Random(2)
    pool = ["".join(draw.choices("abcdefghij", k=5)) for _ in range(300)]
    texts = []
    for i in range(900):
        words = draw.choices(pool, k=draw.randint(20, 120))
        for _ in range(len(words) // 12 if i % 5 == 0 else 0):
            words.insert(draw.randrange(len(words)), draw.choice(["Dimwit,", "blockhead", "nitwit!"]))
        texts.append((i, " ".join(words), int(i % 5 == 0)))
    return texts


def test_toxic_texts_and_their_passages(spark, labelled):
    frame = spark.createDataFrame([(t, y, 1) for _, t, y in labelled[:700]] + [(None, 1, 1), ("x", None, 1)],
                                  "text string, toxic int, word int")
    judge = toxicity.learn_judge(frame)
    mild = " ".join(labelled[1][1].split()[:15])
    texts = [t for _, t, _ in labelled[700:]] + [
        None, "", " \n", "été 中文 " + mild + " nitwit dimwit blockhead " + mild, (mild + " ") * 20_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select(
        "i", judge("text").alias("found")).sort("i").collect()
    scores = [r.found.score for r in rows]
    assert [s >= 0.5 for s in scores[:200]] == [bool(y) for _, _, y in labelled[700:]]
    assert scores[200] == scores[201] == scores[202] == scores[204] < 0.5  # no evidence
    passage, = rows[203].found.passages
    assert texts[203][passage.start:passage.end] == "nitwit dimwit blockhead"


def test_texts_of_one_label_teach_nothing(spark):
    for rows in ([], [("a b", 0)], [("a b", 1)] * 3):
        judge = toxicity.learn_judge(spark.createDataFrame(rows, "text string, toxic int"))
        found = spark.createDataFrame([("a b",)], "text string").select(judge("text").alias("found"))
        assert tuple(found.first().found) == (0.0, [])


def test_stored_documents(spark, labelled, tmp_path):
    docs = spark.createDataFrame([(i, t) for i, t, _ in labelled] + [(5000, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in labelled] + [(5000, 1), (7000, None)],
                                   "doc_id long, toxic int")
    for folder, share in (("full", "true"), ("empty", "false")):
        docs.where(share).write.parquet(f"{tmp_path}/{folder}/documents.parquet")
        labels.where(share).write.parquet(f"{tmp_path}/{folder}/labels.parquet")
    found = corpus.toxic_documents(spark, f"{tmp_path}/full").toPandas().set_index("doc_id")
    assert len(found) == 901 and found.predicted[5000] == 0
    held_out = [(i, y) for i, _, y in labelled if found.held_out[i]]
    assert 100 < len(held_out) < 300
    assert sum(found.predicted[i] == y for i, y in held_out) >= 0.98 * len(held_out)
    assert corpus.toxic_documents(spark, f"{tmp_path}/empty").count() == 0
