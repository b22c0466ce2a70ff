"""Operators on documents against brute force, on odd rows and on empty tables."""

from __future__ import annotations

import os
import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import WORD
from wardbook.llm import (
    contamination,
    fingerprints,
    languages,
    mixing,
    neighbours,
    passages,
    personal,
    tokenfiles,
)
from wardbook.llm.words import frees_memory


def _shingles(text: str | None, n: int) -> set:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} - {()})


@pytest.mark.parametrize("min_words", [5, 13, 30])
def test_repeated_passages(docs, texts, min_words):
    words = {i: WORD.findall(t or "") for i, t in sorted(texts.items())}
    first: dict[tuple, int] = {}
    for i, w in words.items():
        for k in range(len(w) - min_words + 1):
            first.setdefault(tuple(w[k:k + min_words]), i)
    got = {r.doc_id: r for r in passages.remove_repeats(docs, min_words).collect()}
    assert len(got) == len(texts)
    for i, w in words.items():
        gone = set()
        for k in range(len(w) - min_words + 1):
            if first[tuple(w[k:k + min_words])] < i:
                gone |= set(range(k, k + min_words))
        assert got[i].kept == " ".join(x for k, x in enumerate(w) if k not in gone)
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(gone))


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80)])
def test_link_components(docs, texts, words, percent):
    sets = {i: _shingles(t, words) for i, t in texts.items()}
    top = {i: i for i in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((top[a], top[b]))
                top = {i: low if t == high else t for i, t in top.items()}
    got = {r.doc_id: r for r in neighbours.link_components(docs, words, percent).collect()}
    assert {i: r.component_id for i, r in got.items()} == top
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}


def test_long_lists_are_scanned_in_blocks(docs, texts, monkeypatch):
    whole = {tuple(r) for r in neighbours.link_components(docs, 4, 85).collect()}
    monkeypatch.setattr(neighbours, "SHORT", 2)
    monkeypatch.setattr(neighbours, "BLOCK", 7)
    assert {tuple(r) for r in neighbours.link_components(docs, 4, 85).collect()} == whole


def test_benchmark_items(spark, docs, texts):
    long_text = texts[116].split(" ")
    items = {1: texts[118], 2: " ".join(long_text[500:520]), 3: "never seen in any text at all",
             4: None, 5: "", 6: "ONE", 7: texts[60], 8: " ".join(long_text[9000:9300])}
    table = spark.createDataFrame(list(items.items()), "item_id long, text string")
    want = set()
    for n, item in items.items():
        size = min(5, len(WORD.findall(item or "")))
        own = _shingles(item, size) if size else set()
        want |= {(i, n) for i, t in texts.items()
                 if own and len(own & _shingles(t, size)) >= 0.8 * len(own)}
    assert {(r.doc_id, r.item_id) for r in contamination.find_items(docs, table).collect()} == want


def test_benchmark_blocks_are_read_by_the_tasks(docs, texts, spark, monkeypatch):
    items = spark.createDataFrame([(i, texts[i]) for i in (60, 116, 118)], "item_id long, text string")
    whole = {tuple(r) for r in contamination.find_items(docs, items).collect()}

    def fetched(*_, **__):
        raise AssertionError("items were fetched row by row")

    monkeypatch.setattr(type(items), "toLocalIterator", fetched)
    monkeypatch.setattr(contamination, "BLOCK_BYTES", 1 + sum(len(texts[i]) for i in (60, 116, 118)) // 3)
    assert {tuple(r) for r in contamination.find_items(docs, items).collect()} == whole != set()


def test_token_files_round_trip(spark, docs, texts):
    from tokenizers import Tokenizer

    path = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(str(path))
    folder = tokenfiles.write_token_files(docs, path.read_text(encoding="utf-8"), 2, 20_000)
    got = {r.doc_id: r for r in tokenfiles.read_token_files(folder, docs).collect()}
    start = 0
    for i, text in sorted(texts.items()):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(got[i].ids, "<u4").tolist() == ids
        assert (got[i].start, got[i].n_tokens) == (start, len(ids))
        start += len(ids)
    unknown = spark.range(1000, 3000).withColumnRenamed("id", "doc_id")
    assert tokenfiles.read_token_files(folder, unknown).count() == 0


def test_token_files_keep_repeated_keys(spark):
    path = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = spark.createDataFrame([(1, "a"), (1, "b c"), (None, "d"), (2, "e")], "doc_id long, text string")
    folder = tokenfiles.write_token_files(rows, path.read_text(encoding="utf-8"))
    got = tokenfiles.read_token_files(folder, rows).collect()
    assert sorted(r.doc_id or 0 for r in got) == [0, 1, 1, 2]
    assert len({r.start for r in got}) == 4


def test_fingerprints(spark):
    rows = spark.createDataFrame([(1, "a\nb\nc", "c\na\n\nb", "b\nc", "a"), (2, None, "", "", None)],
                                 "id int, one string, other string, less string, gone string")
    mark = fingerprints.fingerprint
    got = rows.select(
        mark("one").alias("one"), mark("other").alias("other"),
        fingerprints.without_paragraphs(mark("one"), "gone").alias("less"),
        mark("less").alias("want"), fingerprints.with_paragraphs(mark("less"), "gone").alias("more"),
        fingerprints.likeness(mark("one"), mark("other")).alias("near")).collect()
    for r in got:
        assert r.one == r.other == r.more and r.less == r.want and r.near == 1


def test_languages_held_out(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    identify = languages.identifier(languages.learn_profiles(docs.where(~held), per_language=50))
    got = docs.where(held & F.col("lang").isNotNull()).select("lang", identify("text").alias("f"))
    assert got.where("lang = f.lang").count() >= 0.97 * got.count()
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",)], "text string")
    assert {tuple(r.f) for r in odd.select(identify("text").alias("f")).collect()} == {("und", 0.0)}
    nothing = languages.identifier({})
    assert odd.select(nothing("text").alias("f")).first().f.lang == "und"


def test_mixing_meets_overlapping_quotas(spark):
    rows = [(i, ["a"] if i % 3 else ["a", "b"], 10 + i % 7) for i in range(300)]
    rows += [(500, [None], 40), (501, [], 9), (502, ["b"], 0), (503, None, 5)]
    sized = spark.createDataFrame(rows, "doc_id long, sources array<string>, size long")
    quotas = {"a": 2500, "b": 1500, None: 60}
    got = mixing.take_words(sized, quotas).collect()
    assert len(got) == len(rows)
    assert all(0 <= r.taken <= 2 * r["size"] for r in got)
    assert sum(r.taken for r in got) == sum(quotas.values())
    again = mixing.take_words(sized.repartition(7), quotas).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, again), key=repr)


def test_targets_stop_at_repeats():
    got = mixing.targets({"a": 10, "b": 100, "c": 100}, {"a": 5, "b": 2, "c": 1}, 1.5, 2)
    assert got["a"] == 20 and got["b"] == 196.66666666666666 and abs(sum(got.values()) - 315) < 1e-9


def test_personal_data(spark):
    # All addresses and numbers are made up for the test.
    text = ("é mail a.b@ex.org, 10.0.0.255 300.1.1.1 card 4539 1488 0343 6467, 4539148803436468 "
            "call +1 (555) 010-9999 IBAN GB82 WEST 1234 5698 7654 32, id 123-45-6789 ssn 123-45-6789")
    rows = spark.createDataFrame([(1, text, "x"), (2, None, "x"), (3, "", "x")],
                                 "doc_id long, text string, spans string")
    got = {r.doc_id: r.spans for r in personal.find_personal_data(rows).collect()}
    assert [(s.kind, s.value) for s in got[1]] == [
        ("email", "a.b@ex.org"), ("ip", "10.0.0.255"), ("card", "4539 1488 0343 6467"),
        ("phone", "+1 (555) 010-9999"), ("iban", "GB82 WEST 1234 5698 7654 32"),
        ("national_id", "123-45-6789")]
    assert all(text[s.start:s.end] == s.value and 0 <= s.score <= 1 for s in got[1])
    assert got[2] == got[3] == []


def test_empty_tables(no_docs):
    assert passages.remove_repeats(no_docs).count() == 0
    assert neighbours.link_components(no_docs).count() == 0
    path = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = tokenfiles.write_token_files(no_docs, path.read_text(encoding="utf-8"))
    assert tokenfiles.read_token_files(folder, no_docs).count() == 0
    items = no_docs.withColumnRenamed("doc_id", "item_id")
    assert contamination.find_items(no_docs, items).count() == 0
    sized = no_docs.select("doc_id", F.array("kept").alias("sources"), F.col("size").cast("long"))
    assert mixing.take_words(sized, {}).count() == 0


def test_mixing_needs_no_python_workers(spark):
    sized = spark.range(50).selectExpr("id AS doc_id", "array(if(id % 2 = 0, 'a', 'b')) AS sources", "id + 1 AS size")
    taken = mixing.take_words(sized, {"a": 300.0, "b": 900.0})
    assert "ExistingRDD" not in taken._jdf.queryExecution().toString()
    sums = dict(taken.groupBy(taken.sources[0]).sum("taken").collect())
    assert sums == {"a": 300, "b": 900}


def test_finished_tasks_give_memory_back():
    def resident():
        with open("/proc/self/statm") as file:
            return int(file.read().split()[1]) * 4096

    def task(batches):
        for size in batches:
            blocks = [bytearray(size) for _ in range(2000)]
            last = bytearray(size)  # keeps the allocator from shrinking by itself
            del blocks
            yield last

    run, before = frees_memory(task), resident()
    held = list(run([50_000]))
    assert len(held) == 1
    assert resident() - before < 20e6
