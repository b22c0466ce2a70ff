"""Hard negatives and whitening against plain numpy over small invented vectors."""

from __future__ import annotations

import numpy as np
import pytest

from wardbook.llm import corpus, negatives, whitening


@pytest.fixture(scope="module")
def vectors():
    """Rows of vec_id, label and a whole-number vector, with ties and repeated vectors."""
    draw = np.random.default_rng(3)
    found = [(i, int(draw.integers(3)), draw.integers(-9, 30, 5).tolist()) for i in range(120)]
    found += [(200 + i, i % 2, [7, 7, 7, 7, 7]) for i in range(30)]
    return found


def negatives_of(rows, is_anchor):
    expected = []
    for a, label, x in rows:
        if not is_anchor(a):
            continue
        scored = sorted((-int(np.dot(x, y)), i, other) for i, other, y in rows if i != a)
        for less, p, _ in [s for s in scored if s[2] == label][:5]:
            hard = [s for s in scored if s[2] != label and 50 * -less <= -100 * s[0] <= 95 * -less]
            expected += [(a, p, rank, i, -less, -s) for rank, (s, i, _) in enumerate(hard[:3], 1)]
    return sorted(expected)


@pytest.mark.parametrize("group", [8192, 40])
def test_negatives_equal_brute_force(spark, vectors, monkeypatch, group):
    monkeypatch.setattr(negatives, "GROUP", group)
    odd = [(500, None, [1, 2, 3, 4, 5]), (501, 1, None), (502, 1, [1, None, 3, 4, 5])]
    frame = spark.createDataFrame([(*r, 1, "x") for r in vectors + odd],
                                  "vec_id long, label int, vector array<long>, number int, cell string")
    found = negatives.mine_negatives(frame.withColumn("is_anchor", frame.vec_id % 4 == 0))
    assert sorted(map(tuple, found.collect())) == negatives_of(vectors, lambda i: i % 4 == 0)
    assert not negatives.mine_negatives(frame.where("vec_id < 0").selectExpr("*", "true is_anchor")).count()


def test_exact_products_of_long_and_large_vectors():
    draw = np.random.default_rng(1)
    a, b = draw.integers(-4000, 4000, (20, 3000)), draw.integers(-4000, 4000, (30, 3000))
    bound = int(max((a ** 2).sum(axis=1).max(), (b ** 2).sum(axis=1).max()))
    assert (negatives.exact_products(a, b, bound) == a @ b.T).all()
    with pytest.raises(ValueError):
        negatives.exact_products(a, b, 1 << 60)


def components_of(x, count):
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    return centred, values[::-1][:count], directions[:, ::-1][:, :count]


@pytest.mark.parametrize("size", [6, 60])
def test_whitening_equals_eigenvectors(spark, size):
    draw = np.random.default_rng(2)
    x = (draw.normal(size=(400, size)) * np.linspace(5, 90, size)).astype(int) + 10 ** 6
    frame = spark.createDataFrame([(i, v, "x") for i, v in enumerate(x.tolist())],
                                  "vec_id long, vector array<long>, place string")
    found = whitening.find_components(frame, 4)
    centred, values, directions = components_of(x, 4)
    assert np.allclose(found.variances, values, rtol=1e-12)
    assert whitening.identity_error(frame, found) < 1e-12
    rows = frame.select("vec_id", whitening.whitener(found)("vector").alias("white")).collect()
    white = np.array([r.white for r in sorted(rows)])
    expected = centred @ directions / np.sqrt(values)
    assert np.allclose(np.abs(white), np.abs(expected), atol=1e-9)


def test_whitening_of_few_or_equal_vectors(spark):
    def found(rows):
        return whitening.find_components(spark.createDataFrame(rows, "vector array<long>"), 3)

    assert found([]) is None
    assert len(found([([3, 4],)]).variances) == 0
    assert len(found([([3, 4],)] * 9).variances) == 0
    assert np.allclose(found([([3, 4],), ([5, 4],)] * 4).variances, [1.0])  # one direction varies


def test_stored_embeddings_with_odd_rows(spark, tmp_path):
    draw = np.random.default_rng(4)
    rows = [(i, draw.normal(size=4).tolist(), i % 3) for i in range(300)]
    odd = [(900, None, 1), (901, [1.0, None, 0.0, 0.0], 1), (902, [1.0, float("nan"), 0.0, 0.0], 1),
           (903, [float("-inf"), 0.0, 0.0, 0.0], 1), (904, draw.normal(size=4).tolist(), None)]
    frame = spark.createDataFrame([(*r, 5) for r in rows + odd],
                                  "vec_id long, embedding array<float>, label int, vector int")
    frame.write.parquet(f"{tmp_path}/full/embeddings.parquet")
    frame.where("vec_id < 0").write.parquet(f"{tmp_path}/empty/embeddings.parquet")

    white = corpus.whitened_embeddings(spark, f"{tmp_path}/full").toPandas()
    assert len(white) == 301 * 4 and set(white.n) == {301} and white.identity_error.max() < 1e-12
    x = np.floor(64 * np.array([np.float32(v) for _, v, _ in [*rows, odd[-1]]], float)).astype(int)
    distances = ((301 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert white[white.component == 1].sort_values("vec_id").deviation.tolist() == distances.tolist()

    hard = corpus.hard_negatives(spark, f"{tmp_path}/full")
    whole = [(i, (label + (i % 7 == 0)) % 10, np.floor(256 * np.array(np.float32(v), float)).astype(int))
             for i, v, label in rows]
    assert sorted(map(tuple, hard.collect())) == negatives_of(whole, lambda i: i % 50 == 0)
    for query in (corpus.whitened_embeddings, corpus.hard_negatives):
        none = query(spark, f"{tmp_path}/empty")
        assert none.count() == 0 and none.dtypes == query(spark, f"{tmp_path}/full").dtypes
