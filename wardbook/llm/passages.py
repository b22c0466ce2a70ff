"""Removal of word passages that an earlier document already holds.

A document loses every word covered by a window of ``min_words`` words that also
occurs in a document with a smaller ``doc_id``. Windows are found level by level:
every full window is first represented by its half-length sub-window of smallest
hash, which equal windows share. Only where that short window repeats in another
document is it extended to twice the length, and so on up to ``min_words``;
longer repeats need no level of their own, because full windows cover them.

The corpus is dealt into chunks of documents. At each level a chunk sends each
distinct window hash once, packed by hash range, and gets one bit back: whether
another chunk holds it too. So a passage that a third of all documents share is
one value per chunk, and no task sees more than one chunk or one hash range.
Equal 64-bit hashes count as equal windows; of n windows about n / 2**64 are
expected to be taken for repeats by mistake.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm import work
from wardbook.llm.words import split_words, windows

CHUNK_BYTES = 8 << 20
RANGE_WINDOWS = 2_000_000
NO_ID = np.iinfo(np.int64).max
_SENT = "part int, chunk int, hashes binary, docs binary"
_BITS = "chunk int, level int, part int, bits binary"


def levels(min_words: int, shortest: int = 7) -> list[int]:
    """Window lengths from the first level to ``min_words``, each twice the one before."""
    lengths = [min_words]
    while lengths[0] > shortest:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


class _Chunk:
    """The windows of one chunk of documents that each level has to test."""

    def __init__(self, docs: pa.Table, lengths: list[int]):
        self.ids = docs.column("doc_id").fill_null(NO_ID).to_numpy()
        self.words = split_words(docs.column("text"))
        owner = np.repeat(np.arange(len(self.ids)), self.words.counts)
        hashes, at = windows(self.words.hashes, self.words.first, lengths[-1])
        self.tested = [(hashes, at, None)]
        for length, longer in zip(lengths[-2::-1], lengths[:0:-1], strict=True):
            short = np.full(len(self.words.hashes), np.iinfo(np.uint64).max, np.uint64)
            found, where = windows(self.words.hashes, self.words.first, length)
            short[where] = found
            above = self.tested[0][1]
            best, least = above.copy(), short[above]
            for shift in range(1, longer - length + 1):
                other = short[above + shift]
                better = other < least
                best[better], least[better] = above[better] + shift, other[better]
            at, link = np.unique(best, return_inverse=True)
            self.tested[0] = (*self.tested[0][:2], link)
            self.tested.insert(0, (short[at], at, None))
        self.owner = owner

    def distinct(self, level: int, bits: dict[int, np.ndarray]):
        """Still open windows of a level: their indexes, distinct hashes, and first documents."""
        still_open = np.ones(len(self.tested[0][0]), bool)
        for k in range(level + 1):
            hashes, at, link = self.tested[k]
            if k:
                still_open = repeated[link]
            index = np.flatnonzero(still_open)
            found, inverse = np.unique(hashes[index], return_inverse=True)
            ids = self.ids[self.owner[at[index]]]
            least = np.full(len(found), NO_ID)
            np.minimum.at(least, inverse, ids)
            if k < level:
                most = np.full(len(found), -NO_ID)
                np.maximum.at(most, inverse, ids)
                repeated = np.zeros(len(hashes), bool)
                repeated[index] = (bits[k].astype(bool) | (most > least))[inverse]
        return index, found, inverse, least, ids


def _bits(table: pa.Table | None) -> dict[int, np.ndarray]:
    """Answers of each level, in the order of the chunk's distinct hashes."""
    found: dict[int, list] = {}
    for row in table.to_pylist() if table is not None else []:
        found.setdefault(row["level"], []).append((row["part"], row["bits"]))
    return {k: np.concatenate([np.frombuffer(b, np.uint8) for _, b in sorted(v)]) if v else
            np.zeros(0, np.uint8) for k, v in found.items()}


class _NoBits(dict):
    def __missing__(self, key):
        return np.zeros(0, np.uint8)


def _sender(lengths: list[int], level: int, n_parts: int):
    """Per chunk: the distinct open hashes of one level, packed by hash range."""
    last = level == len(lengths) - 1
    edges = np.array([(i << 64) // n_parts for i in range(1, n_parts)], dtype=np.uint64)

    def send(docs: pa.Table, answers: pa.Table | None) -> pa.Table:
        chunk = docs.column("chunk")[0].as_py() if docs.num_rows else 0
        _, found, _, least, _ = _Chunk(docs, lengths).distinct(level, _NoBits(_bits(answers)))
        cuts = [0, *np.searchsorted(found, edges), len(found)]
        rows = [(i, chunk, found[a:b].tobytes(), least[a:b].tobytes() if last else b"")
                for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if a < b]
        columns = list(zip(*rows, strict=True)) or [[], [], [], []]
        return pa.table({"part": pa.array(columns[0], pa.int32()),
                         "chunk": pa.array(columns[1], pa.int32()),
                         "hashes": pa.array(columns[2], pa.binary()),
                         "docs": pa.array(columns[3], pa.binary())})

    def send_first(docs: pa.Table) -> pa.Table:
        return send(docs, None)

    return send if level else send_first


def _judge(level: int, last: bool):
    """Per hash range: which hashes of each chunk another chunk holds (last level: earlier)."""

    def judge(sent: pa.Table) -> pa.Table:
        blobs = [np.frombuffer(x, np.uint64) for x in sent.column("hashes").to_pylist()]
        hashes = np.concatenate(blobs)
        if last:
            docs = np.concatenate([np.frombuffer(x, np.int64)
                                   for x in sent.column("docs").to_pylist()])
            order = np.lexsort((docs, hashes))
        else:
            order = np.argsort(hashes, kind="stable")
        ordered = hashes[order]
        new = np.ones(len(ordered), bool)
        new[1:] = ordered[1:] != ordered[:-1]
        group = np.cumsum(new) - 1
        answer = np.zeros(len(ordered), np.uint8)
        if last:
            answer[order] = docs[order] > docs[order][new][group]
        else:
            answer[order] = np.bincount(group)[group] > 1
        cuts = np.cumsum([0, *map(len, blobs)])
        return pa.table({
            "chunk": sent.column("chunk").cast(pa.int32()),
            "level": pa.array([level] * len(blobs), pa.int32()),
            "part": sent.column("part").cast(pa.int32()),
            "bits": pa.array([answer[a:b].tobytes()
                              for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary())})

    return judge


def _finisher(lengths: list[int]):
    """Per chunk: every document without its covered words."""

    def finish(docs: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = _Chunk(docs, lengths)
        bits, level = _NoBits(_bits(answers)), len(lengths) - 1
        index, found, inverse, least, ids = chunk.distinct(level, bits)
        earlier = bits[level].astype(bool)[inverse] if len(found) else np.zeros(0, bool)
        at = chunk.tested[level][1][index][earlier | (ids > least[inverse])]
        words = chunk.words
        cover = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(cover, at, 1)
        np.add.at(cover, at + lengths[-1], -1)
        kept = np.cumsum(cover[:-1]) == 0
        texts, bounds = joined_words(words, kept)
        removed = np.concatenate([[0], np.cumsum(~kept)])[words.first]
        return pa.table({
            "doc_id": docs.column("doc_id"),
            "n_words": pa.array(words.counts, pa.int64()),
            "n_removed": pa.array(np.diff(removed), pa.int64()),
            "kept": pa.LargeStringArray.from_buffers(
                len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(texts)).cast(pa.string())})

    return finish


def joined_words(words, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and bounds of each text's kept words, joined by one space."""
    which = np.flatnonzero(kept)
    owner = np.searchsorted(words.first, which, "right") - 1
    data = words.data.copy()
    depth = np.zeros(len(data) + 1, np.int8)
    depth[words.starts[which]] += 1
    depth[words.ends[which]] -= 1
    take = np.cumsum(depth[:-1], dtype=np.int8).astype(bool)
    followed = which[:-1][owner[1:] == owner[:-1]]
    gaps = words.ends[followed]
    data[gaps], take[gaps] = 0x20, True
    bounds = np.concatenate([[0], np.cumsum(take)])[words.bounds].astype(np.int64)
    return data[take], bounds


def remove_repeats(docs: DataFrame, min_words: int = 13) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_removed`` and the ``kept`` text.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Kept words are joined by one space. A null or blank text has no words and an
    empty kept text. Rows with the same ``doc_id`` never remove words from each
    other; a document without ``doc_id`` counts as later than all others. An empty
    table gives an empty result.
    """
    size = work.text_size(docs)
    lengths = levels(min_words)
    n_parts = work.parts(size // 6, RANGE_WINDOWS)
    chunk = F.pmod(F.xxhash64("doc_id"), F.lit(work.parts(size, CHUNK_BYTES))).cast("int")
    dealt = docs.select(F.col("doc_id").cast("long"), "text", chunk.alias("chunk"))
    answers = None
    for level in range(len(lengths)):
        send = _sender(lengths, level, n_parts)
        chunks = dealt.groupBy("chunk")
        if level:
            chunks = chunks.cogroup(answers.groupBy("chunk"))
        sent = chunks.applyInArrow(send, _SENT)
        judged = sent.groupBy("part").applyInArrow(
            _judge(level, level == len(lengths) - 1), _BITS)
        answers = judged if answers is None else answers.unionByName(judged)
    return dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        _finisher(lengths), "doc_id long, n_words long, n_removed long, kept string")
