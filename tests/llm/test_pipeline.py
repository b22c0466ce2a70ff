"""Every stage of the corpus pipeline over odd rows and columns that clash with its own."""

from __future__ import annotations

import pytest

import corpus_pipeline
from wardbook.llm import corpus

STAGES = dict(corpus_pipeline.STAGES)
CLASHES = ["found", "row", "time", "times", "taken", "pattern", "draw", "edge", "size", "sources"]


@pytest.fixture(scope="module")
def stored(spark, docs, texts, tmp_path_factory):
    """Documents with all columns, in the folder that the stages get."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, texts[118]), (2, None), (3, "")], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    rows = docs.select("doc_id", "text").selectExpr(
        "*", "if(doc_id % 3 = 0, null, 'en') lang", "if(doc_id % 7 = 0, null, concat('s', doc_id % 2)) source",
        "length(text) n_chars", *[f"'x{i}' {c}" for i, c in enumerate(CLASHES)])
    return folder, rows


@pytest.mark.parametrize("name", [n for n in STAGES if n != "tokens"])
def test_stages_keep_rows_as_they_are(spark, stored, texts, name):
    folder, rows = stored
    found = STAGES[name](spark, rows, folder)
    assert found.columns == rows.columns
    before = {r.doc_id: r.asDict() | {"lang": None} for r in rows.collect()}
    after = found.collect()
    assert all(r.asDict() | {"lang": None} == before[r.doc_id] for r in after)
    ids = {r.doc_id for r in after}
    if name == "languages":
        assert set(texts) - ids == {110, 111, 112} and all(r.lang for r in after)
    if name == "copies":
        assert 113 in ids and 114 not in ids and 110 in ids  # "one" and "ONE"; texts without words stay
    if name == "benchmark":
        assert set(texts) - ids == {118, *range(40, 52)}
    assert STAGES[name](spark, rows.where("false"), folder).count() == 0


def test_repeated_ids_and_the_mix(spark, stored):
    folder, rows = stored
    twice = rows.unionByName(rows)
    for name in ("languages", "copies", "benchmark"):
        counts = STAGES[name](spark, twice, folder).groupBy("doc_id").count()
        assert counts.where("count <> 2").count() == 0
    words = corpus.count_words(rows["text"]).alias("n")
    total = sum(r.n for r in rows.select(words).collect())
    mixed = corpus.mixed_documents(rows, share=1.5)
    assert sum(r.n for r in mixed.select(corpus.count_words(mixed["text"]).alias("n")).collect()) > 1.2 * total
    assert mixed.groupBy("doc_id").count().where("count > 2").count() == 0
