"""Exact Jaccard join of shingle sets, and the components that its links form.

A document's set holds its distinct word shingles. Documents with equal sets form one
class and are compared once, through their smallest ``doc_id``. Candidate pairs come
from a size-aware join:

* A small set lists the hashes of all its subsets that a partner must share. Two
  linked small sets always meet at such a subset.
* For a large set that would be far too many subsets, so it joins inverted lists
  keyed by four of its min-hashes. Of two sets that share 85 % of their union, one
  pair in a billion meets in none of its ``LISTS`` lists; at 80 %, one in two million.

The boundary is the largest size whose subsets cost no more rows than the lists do.
Sets near it use both. All candidate pairs are then checked on their whole sets.

In a first round every list links its members to its smallest one, so a group of
thousands of near copies gives one pair per member, not all pairs. Only lists whose
members are still in different components are looked at again: pair by pair if they are
short, else by scanning the inverted lists of their shingles block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from wardbook.llm import work
from wardbook.llm.components import components
from wardbook.llm.words import SMALL_SLICE_BYTES, frees_memory, mix, slices, split_words, windows

LISTS = 28
FOLD = 4     # min-hashes that make the key of a list
SHORT = 16   # members of a list that is compared pair by pair
BLOCK = 1000  # members of a long list that are compared in one task
_KEPT = 6  # bytes of each shingle hash that the exact check compares


def shingle_sets(column: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text, letters A-Z lower-cased."""
    found = split_words(column, lower=True)
    hashes, at = windows(found.hashes, found.first, words)
    cuts = np.searchsorted(at, found.first)
    sets = [np.unique(hashes[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
    for length in range(1, words):
        for d in np.flatnonzero(found.counts == length):
            a, b = found.first[d], found.first[d + 1]
            sets[d] = windows(found.hashes[a:b], np.array([0, length]), length)[0]
    return sets


def least_overlap(size: int, percent: int) -> int:
    """Shingles that a set of this size must share with any partner."""
    return -(-size * percent // 100)


def small_size(percent: int) -> int:
    """The largest set size whose subsets are no more than the lists of a large set."""
    size = 1
    while sum(math.comb(size + 1, d)
              for d in range(size + 2 - least_overlap(size + 1, percent))) <= LISTS:
        size += 1
    return size


def list_keys(shingles: np.ndarray, percent: int, small: int) -> np.ndarray:
    """Hashes of the subsets and lists where a set looks for partners."""
    keys = []
    if len(shingles) <= small:
        spread = mix(shingles)
        for d in range(len(shingles) + 1 - least_overlap(len(shingles), percent)):
            keys += [np.delete(spread, x).sum(dtype=np.uint64)
                     for x in combinations(range(len(shingles)), d)]
    if len(shingles) >= least_overlap(small + 1, percent):
        factors = mix(np.arange(FOLD * LISTS, dtype=np.uint64)) | np.uint64(1)
        least = np.empty(FOLD * LISTS, np.uint64)
        for a in range(0, len(factors), 8):  # a few rows at a time stay in the cache
            least[a:a + 8] = (factors[a:a + 8, None] * shingles).min(axis=1)
        folded = np.arange(LISTS, dtype=np.uint64)
        for k in range(FOLD):
            folded = mix(folded + least[k::FOLD])
        keys += list(folded)
    return np.array(keys, np.uint64)


def _signer(words: int, percent: int):
    small = small_size(percent)

    @frees_memory
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column("text"), SMALL_SLICE_BYTES):
                sets = shingle_sets(batch.column("text").slice(start, stop - start), words)
                known: dict[int, list] = {}
                classes = [int(mix(s).sum(dtype=np.uint64).view(np.int64)) for s in sets]
                for s, c in zip(sets, classes, strict=True):
                    if c not in known:
                        known[c] = list_keys(s, percent, small).view(np.int64) if len(s) else []
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(start, stop - start),
                    pa.array([len(s) for s in sets], pa.int64()), pa.array(classes, pa.int64()),
                    pa.array([known[c] for c in classes], pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "class", "keys"])

    return sign


def _setter(words: int):
    @frees_memory
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column("text"), SMALL_SLICE_BYTES):
                sets = shingle_sets(batch.column("text").slice(start, stop - start), words)
                packed = [s.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :_KEPT].tobytes()
                          for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, stop - start),
                     pa.array(packed, pa.binary())], ["doc_id", "shingles"])

    return pack


def _unpacked(raw: bytes) -> np.ndarray:
    wide = np.zeros((len(raw) // _KEPT, 8), np.uint8)
    wide[:, 8 - _KEPT:] = np.frombuffer(raw, np.uint8).reshape(-1, _KEPT)
    return wide.view(">u8").ravel().astype(np.uint64)


@F.arrow_udf(LongType())
def _shared(one: pa.Array, other: pa.Array) -> pa.Array:
    """How many shingles two packed sets share."""
    return pa.array([len(np.intersect1d(_unpacked(a.as_py()), _unpacked(b.as_py()),
                                        assume_unique=True))
                     for a, b in zip(one, other, strict=True)], pa.int64())


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets reach the threshold."""
    size = F.length("set_a") / _KEPT + F.length("set_b") / _KEPT
    return (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b")), "b")
            .withColumn("shared", _shared("set_a", "set_b"))
            .where(100 * F.col("shared") >= percent * (size - F.col("shared")))
            .select("a", "b"))


def _scanner(percent: int):
    """Per block of a long list: one row for each member, with a member it is connected to."""
    def scan(members: pa.Table) -> pa.Table:
        docs = members.column("doc").to_numpy()
        sets = [_unpacked(x) for x in members.column("shingles").to_pylist()]
        sizes = np.array([len(x) for x in sets])
        owner = np.repeat(np.arange(len(docs)), sizes)
        distinct, place, count = np.unique(np.concatenate(sets), return_inverse=True,
                                           return_counts=True)
        common = count > 1  # a shingle of one member adds to no overlap
        place, owner = (np.cumsum(common) - 1)[place][common[place]], owner[common[place]]
        order = np.argsort(place, kind="stable")
        place, owner = place[order], owner[order]
        shared = np.zeros((len(docs), len(docs)), np.float32)
        for start in range(0, int(common.sum()), 4096):
            a, b = np.searchsorted(place, [start, start + 4096])
            holds = np.zeros((len(docs), 4096), np.float32)
            holds[owner[a:b], place[a:b] - start] = 1
            shared += holds @ holds.T
        linked = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
        np.fill_diagonal(linked, True)
        label, before = np.arange(len(docs)), None
        while before is None or (label != before).any():
            before = label
            label = np.where(linked, label, len(docs)).min(axis=1)
        return pa.table({"a": docs[label], "b": docs}).filter(pa.array(label != np.arange(len(docs))))

    return scan


def _scanned(lists: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Connected members (a, b) of the long lists in ``lists`` (key, doc, members)."""
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int")
    pairs = F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("long"))).otherwise(F.transform(
        F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: i != F.col("own")),
        lambda i: F.least(i, "own").cast("long") * F.col("blocks") + F.greatest(i, "own")))
    dealt = (lists.withColumn("blocks", blocks).withColumn("own", own)
             .select("key", "doc", F.explode(pairs).alias("pair")))
    return (dealt.join(sets.withColumnRenamed("doc_id", "doc"), "doc")
            .groupBy("key", "pair").applyInArrow(_scanner(percent), "a long, b long"))


def link_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents link when their sets share at least ``percent`` % of their union.
    ``component_id`` is the smallest ``doc_id`` reachable over links, the document itself
    included. A text with fewer than ``words`` words has one shingle, the whole of it; a
    null or blank text has none and links with nothing. ``docs`` needs ``doc_id`` (long)
    and ``text``; other columns are ignored. A document without ``doc_id`` is returned
    with a null ``component_id`` and links with nothing; rows that repeat a ``doc_id``
    count as one document with several texts. An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    signed = work.written(texts.mapInArrow(
        _signer(words, percent), "doc_id long, n_shingles long, class long, keys array<long>"),
        "signed")
    classes = (signed.where("n_shingles > 0 and doc_id is not null").groupBy("class", "n_shingles")
               .agg(F.min("doc_id").alias("doc"), F.any_value("keys").alias("keys")))
    rows = classes.select("doc", "n_shingles", F.explode(F.array_distinct("keys")).alias("key"))
    leaders = (rows.groupBy("key").agg(F.min("doc").alias("leader"), F.max("doc").alias("other"))
               .where("leader < other").select("key", "leader"))
    lists = work.written(rows.join(leaders, "key"), "lists")
    near = (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))

    members = lists.select("doc").distinct()
    sets = work.written(
        texts.join(members.withColumnRenamed("doc", "doc_id"), "doc_id", "left_semi")
        .mapInArrow(_setter(words), "doc_id long, shingles binary"), "sets")
    stars = lists.where("doc <> leader").select(F.col("leader").alias("a"), F.col("doc").alias("b"))
    links = work.written(_linked(stars.distinct(), sets, percent), "links")
    found = components(links)

    placed = lists.join(found, lists["doc"] == found["node"], "left").select(
        "key", "doc", "leader", "n_shingles", F.coalesce("component", "doc").alias("component"))
    split = (placed.groupBy("key").agg(
        F.min("component").alias("x"), F.max("component").alias("y"),
        F.count("*").alias("members")).where("x < y").select("key", "members"))
    open_ = work.written(placed.join(split, "key"), "open")
    short = open_.where(F.col("members") <= SHORT)
    one = short.select("key", F.col("doc").alias("a"), F.col("n_shingles").alias("n_a"),
                       F.col("component").alias("of_a"))
    other = short.select("key", F.col("doc").alias("b"), F.col("n_shingles").alias("n_b"),
                         F.col("component").alias("of_b"))
    crossing = one.join(other, "key").where(
        (F.col("a") < F.col("b")) & (F.col("of_a") != F.col("of_b")) & near)
    more = _linked(crossing.select("a", "b").distinct(), sets, percent).unionByName(
        _scanned(open_.where(F.col("members") > SHORT), sets, percent))
    found = components(links.unionByName(more))

    labels = classes.join(found, classes["doc"] == found["node"], "left").select(
        "class", "n_shingles", F.coalesce("component", "doc").alias("component"))
    linked = signed.select("doc_id", "n_shingles", "class").join(
        labels, ["class", "n_shingles"], "left")
    return linked.select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
