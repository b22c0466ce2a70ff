"""Benchmark items found inside long documents, by size-partitioned min-hashes.

A short item covers little of a long document, so their min-hashes seldom agree. Items
are therefore partitioned by size (each class twice the one before), and for each
class the documents are cut into overlapping passages of about four times an item, so
that an item lies whole in one passage. Item and passage then share min-hashes: each
shingle falls into one of up to 128 bins, and the smallest hash of a bin is kept. A
passage that agrees with an item in any bin makes a candidate, and the exact share of
the item's shingles that the document holds decides.

An item that a document holds to 80 % is missed less than once in ten million times.
The benchmark is written to the shared folder in numbered blocks of about equal size, and
every block meets every document: each task reads the block that it searches for.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm import work
from wardbook.llm.neighbours import shingle_sets
from wardbook.llm.words import frees_memory, mix, slices, split_words, windows

BLOCK_BYTES = 4 << 20
_FILTER = 1 << 22


class _SizeClass:
    """Items of 2**power to 2**(power + 1) - 1 shingles."""

    def __init__(self, power: int, items: list[tuple[int, np.ndarray]]):
        self.stride = 2 << power
        self.bins = min(128, 8 * self.stride)
        self.repeats = max(1, 8 >> power)
        self.tables = []
        for seed in range(self.repeats):
            least, owner = [], []
            for number, shingles in items:
                hashes = mix(shingles + np.uint64(seed))
                kept = np.full(self.bins, np.iinfo(np.uint64).max, np.uint64)
                np.minimum.at(kept, (hashes % np.uint64(self.bins)).astype(np.int64), hashes)
                kept = kept[kept < np.iinfo(np.uint64).max]
                least.append(kept)
                owner.append(np.full(len(kept), number))
            least, owner = np.concatenate(least), np.concatenate(owner)
            order = np.argsort(least, kind="stable")
            seen = np.zeros(_FILTER, bool)
            seen[least & np.uint64(_FILTER - 1)] = True
            self.tables.append((least[order], owner[order], seen))

    def candidates(self, shingles: np.ndarray, place: np.ndarray, text: np.ndarray):
        """Pairs (text, item) that agree in a bin of some passage.

        ``place``: where a shingle stands in its text; passages of texts do not mix.
        """
        passage = place // self.stride
        shift = np.concatenate([[0], np.cumsum(np.maximum.reduceat(
            passage, np.flatnonzero(np.diff(text, prepend=-1))) + 2)]) if len(text) else [0]
        which = np.cumsum(np.diff(text, prepend=text[:1]) != 0)
        first = np.asarray(shift)[which] + passage
        found = []
        for seed, (least, owner, seen) in enumerate(self.tables):
            hashes = mix(shingles + np.uint64(seed))
            bin_ = (hashes % np.uint64(self.bins)).astype(np.int64)
            kept = np.full((int(shift[-1]) + 1) * self.bins, np.iinfo(np.uint64).max, np.uint64)
            for own in (first, first + 1):  # a passage spans two strides
                np.minimum.at(kept, own * self.bins + bin_, hashes)
            hit = np.flatnonzero(seen[kept & np.uint64(_FILTER - 1)])
            a = np.searchsorted(least, kept[hit], "left")
            n = np.searchsorted(least, kept[hit], "right") - a
            texts = text[np.flatnonzero(np.diff(text, prepend=-1))]
            of = texts[np.searchsorted(shift, hit // self.bins, "right") - 1] if len(hit) else hit
            at = np.repeat(a - (np.cumsum(n) - n), n) + np.arange(n.sum())
            found.append(np.stack([np.repeat(of, n), owner[at]], axis=1))
        return np.unique(np.concatenate(found), axis=0)


def _searcher(folder: str, block: int, words: int, share: float):
    @frees_memory
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        table = pq.read_table(f"{root}/block={block}", filesystem=store, partitioning=None)
        ids, texts = table.column("item_id").to_pylist(), table.column("text").to_pylist()
        items = shingle_sets(pa.array(texts, pa.string()), words)
        lengths = np.minimum(split_words(pa.array(texts, pa.string())).counts, words)
        groups: dict[tuple[int, int], list] = {}
        for number, shingles in enumerate(items):
            if len(shingles):
                key = int(lengths[number]), len(shingles).bit_length() - 1
                groups.setdefault(key, []).append((number, shingles))
        classes = [(length, _SizeClass(power, x)) for (length, power), x in groups.items()]
        for batch in batches:
            doc_ids = batch.column("doc_id")
            for start, stop in slices(batch.column("text")):
                found = split_words(batch.column("text").slice(start, stop - start), lower=True)
                rows = []
                for length in sorted({x for x, _ in classes}):
                    hashes, at = windows(found.hashes, found.first, length)
                    text = np.searchsorted(found.first, at, "right") - 1
                    cuts = np.searchsorted(text, np.arange(stop - start + 1))
                    if not len(hashes):
                        continue
                    for _, sizes in (x for x in classes if x[0] == length):
                        for d, number in sizes.candidates(hashes, at - found.first[text], text):
                            own = items[number]
                            held = np.isin(own, hashes[cuts[d]:cuts[d + 1]]).sum() / len(own)
                            if held >= share:
                                rows.append((doc_ids[start + int(d)].as_py(), ids[number],
                                             float(held)))
                columns = list(zip(*rows, strict=True)) or [[], [], []]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                     pa.array(columns[2], pa.float64())], ["doc_id", "item_id", "containment"])

    return search


def find_items(docs: DataFrame, items: DataFrame, words: int = 5, share: float = 0.8) -> DataFrame:
    """``doc_id``, ``item_id`` and ``containment`` for each item that a document holds.

    An item is held if at least ``share`` of its distinct shingles of ``words`` words occur
    in the document, letters A-Z compared in lower case. An item with fewer words is one
    shingle of that length; null and blank items are never found. ``docs`` needs ``doc_id``
    and ``text``, ``items`` needs ``item_id`` and ``text``; other columns are ignored. Empty
    tables give an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    rows = items.select(F.col("item_id").cast("long"), "text").where("text is not null")
    n = work.parts(work.text_size(rows), BLOCK_BYTES)
    numbered = rows.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(n)))
    folder = work.run_folder(docs.sparkSession, "benchmark")
    numbered.write.partitionBy("block").parquet(folder)
    schema = "doc_id long, item_id long, containment double"
    blocks = [b for b, in numbered.select("block").distinct().sort("block").collect()]
    if not blocks:
        return docs.sparkSession.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, [
        texts.mapInArrow(_searcher(folder, b, words, share), schema) for b in blocks])
