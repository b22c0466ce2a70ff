"""Token-id files with constant-time access by document key.

Documents are encoded and written in ascending key order. Each shard has two files:

    <shard>.ids   the raw ids of all its documents, one after the other, as
                  little-endian unsigned integers (16 bits where the vocabulary
                  fits, else 32)
    <shard>.npz   the index: where each document starts, and a minimal perfect
                  hash of the keys with a stored 32-bit fingerprint per key

The hash needs about three bits a key: keys that meet no other key at a level set
their bit there, the rest go on to the next level, and a key's number is the count
of bits before its own. A key that was never stored is told by its fingerprint,
but for one in 2**32. Shards are written under names of their own for each task
attempt, and only those in the returned manifest count, so a repeated or lost task
leaves a whole set.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm import work
from wardbook.llm.words import frees_memory, hash_ranges, is_space, mix, slices, text_bytes

SHARD_BYTES = 24 << 20
NULL_KEY = np.iinfo(np.int64).min
_MANIFEST = "path string, first_key long, n_docs long, n_ids long"
_KNOWN_PIECES = 1_000_000


def build_hash(keys: np.ndarray) -> dict[str, np.ndarray]:
    """Minimal perfect hash of distinct 64-bit keys."""
    levels, left, seed = [], keys, 0
    while len(left):
        at = _slots(left, seed, 2 * len(left))
        alone = np.bincount(at, minlength=2 * len(left)) == 1
        levels.append(alone)
        left, seed = left[~alone[at]], seed + 1
    bits = np.concatenate(levels) if levels else np.zeros(0, bool)
    return {"sizes": np.array([len(x) for x in levels], np.int64), "bits": np.packbits(bits)}


def _slots(keys: np.ndarray, seed: int, size: int) -> np.ndarray:
    return (mix(keys.view(np.uint64) + mix(np.array([seed + 1], np.uint64)))
            % np.uint64(max(size, 1))).astype(np.int64)


class KeyHash:
    """Numbers 0 to n - 1 for the n keys that the hash was built from."""

    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.sizes = sizes
        self.bits = np.unpackbits(bits, count=int(sizes.sum())).astype(bool)
        self.before = np.concatenate([[0], np.cumsum(self.bits)])

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 for some keys that were not stored."""
        numbers, start = np.full(len(keys), -1), 0
        for seed, size in enumerate(self.sizes):
            open_ = np.flatnonzero(numbers < 0)
            at = start + _slots(keys[open_], seed, int(size))
            hit = self.bits[at]
            numbers[open_[hit]] = self.before[at[hit]]
            start += int(size)
        return numbers


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys.view(np.uint64) ^ np.uint64(0xA5A5A5A5A5A5A5A5)) >> np.uint64(32)).astype(
        np.uint32)


class Encoder:
    """Byte-level BPE ids of many texts.

    Such a tokenizer always starts a new piece at a single space or line end between two
    other characters. So texts are cut there, and each distinct piece is encoded once.
    Plain pieces are encoded many at a time, one on a line.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.wide = self.tokenizer.get_vocab_size() > 1 << 16
        (self.line_end,) = self._ids(["\n"])[0]
        self._forget()

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)  # of the known pieces, sorted
        self.begins = self.lengths = np.zeros(0, np.int32)  # where their ids are
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, raw: bytes, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray,
               plain: np.ndarray) -> None:
        """Encode new pieces and add them to the known ones."""
        flat, lengths = [self.ids], np.zeros(len(hashes), np.int32)
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        starts, ends, n = starts[order], ends[order], int(plain.sum())

        def pieces(start: int, stop: int) -> list[bytes]:
            return [raw[a:b] for a, b in zip(starts[start:stop].tolist(), ends[start:stop].tolist(), strict=True)]

        for at in range(0, n, 1000):
            joined = b"\n".join([*pieces(at, min(at + 1000, n)), b""]).decode()
            ids = np.array(self._ids([joined])[0], np.uint32)
            stops = np.flatnonzero(ids == self.line_end)
            lengths[at:at + len(stops)] = np.diff(stops, prepend=-1) - 1
            flat.append(ids[ids != self.line_end])
        for i, ids in enumerate(self._ids([x.decode() for x in pieces(n, len(order))])):
            lengths[n + i] = len(ids)
            flat.append(np.array(ids, np.uint32))
        begins = (len(self.ids) + np.cumsum(lengths) - lengths).astype(np.int32)
        hashes = np.concatenate([self.hashes, hashes[order]])
        sorted_ = np.argsort(hashes, kind="stable")
        self.hashes = hashes[sorted_]
        self.begins = np.concatenate([self.begins, begins])[sorted_]
        self.lengths = np.concatenate([self.lengths, lengths])[sorted_]
        self.ids = np.concatenate(flat)

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and how many each text has."""
        data, bounds = text_bytes(column)
        starts, ends, hashes, plain = _pieces(data, bounds)
        distinct, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > _KNOWN_PIECES:
            self._forget()
        place = np.searchsorted(self.hashes, distinct)
        new = np.append(self.hashes, np.uint64(0))[place] != distinct
        new |= place == len(self.hashes)
        if new.any():
            first = first[new]
            self._learn(data.tobytes(), starts[first], ends[first], distinct[new], plain[first])
            place = np.searchsorted(self.hashes, distinct)
        each, begins = self.lengths[place][inverse], self.begins[place][inverse]
        total = np.concatenate([[0], np.cumsum(each)])
        ids = self.ids[np.arange(total[-1]) + np.repeat(begins - total[:-1], each)]
        return ids, np.diff(total[np.searchsorted(starts, bounds)])


def _pieces(data: np.ndarray, bounds: np.ndarray):
    """Ranges of the texts between safe cuts, a hash of each, and which are plain.

    A plain piece has no white space but for one leading space.
    """
    # Letters are ASCII or start with byte C3 here; other characters may be white space.
    space, latin = is_space(data), data == 0xC3
    first = (data < 0x80) & ~space | latin
    last = first & ~latin
    last[1:] |= latin[:-1]
    cut = np.zeros(len(data) + 1, bool)
    between = np.zeros(len(data), bool)
    between[1:-1] = last[:-2] & first[2:]
    cut[:-1] = between & ((data == 0x20) | (data == 0x0A))
    cut[1:] |= between & (data == 0x0A)
    cut[bounds] = True
    edges = np.flatnonzero(cut)
    starts, ends = edges[:-1], edges[1:]
    lead = data[starts] == 0x20
    begin = np.minimum(starts + lead, len(data) - 1)
    spaces = np.concatenate([[0], np.cumsum(space)])
    plain = first[begin] & last[ends - 1] & (spaces[ends] - spaces[starts] == lead)
    return starts, ends, hash_ranges(data, starts, ends), plain


def _writer(folder: str, tokenizer_json: str, end_id: int | None):
    """Per range of keys: one shard and its row of the manifest."""

    @frees_memory
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoder(tokenizer_json)
        kind = np.dtype("<u4" if encode.wide else "<u2")
        store, root = fs.FileSystem.from_uri(folder)
        name = uuid.uuid4().hex
        keys, counts, out = [], [], None
        for batch in batches:
            for start, stop in slices(batch.column("text")):
                part = batch.slice(start, stop - start)
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(f"{root}/{name}.ids")
                ids, n = encode(part.column("text"))
                if end_id is not None:
                    ids, n = np.insert(ids, np.cumsum(n), end_id), n + 1
                out.write(ids.astype(kind).tobytes())
                keys.append(part.column("doc_id").fill_null(NULL_KEY).to_numpy())
                counts.append(n)
        if out is None:
            return
        out.close()
        keys, starts = np.concatenate(keys), np.cumsum([0, *np.concatenate(counts)])
        distinct, first, copies = np.unique(keys, return_index=True, return_counts=True)
        index = build_hash(distinct)
        order = np.argsort(KeyHash(**index)(distinct))
        packed = io.BytesIO()
        np.savez(packed, **index, fingerprints=_fingerprints(distinct)[order], first=first[order],
                 copies=copies[order], starts=starts, width=kind.itemsize)
        with store.open_output_stream(f"{root}/{name}.npz") as file:
            file.write(packed.getvalue())
        yield pa.RecordBatch.from_pydict(
            {"path": [name], "first_key": [int(keys[0])], "n_docs": [len(keys)],
             "n_ids": [int(starts[-1])]},
            schema=pa.schema([("path", pa.string()), ("first_key", pa.int64()),
                              ("n_docs", pa.int64()), ("n_ids", pa.int64())]))

    return write


def write_token_files(docs: DataFrame, tokenizer_json: str, end_id: int | None = None,
                      shard_bytes: int = SHARD_BYTES) -> str:
    """Encode all texts, write the shards in ascending ``doc_id`` order, return their folder.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    ``tokenizer_json`` is the content of a byte-level BPE tokenizer file. ``end_id`` is
    appended to every document. A null text counts as empty. Rows that share a
    ``doc_id`` are kept next to each other, ordered by a hash of their text. Rows
    without ``doc_id`` come first, under the smallest long. An empty table gives a
    folder without shards.
    """
    folder = work.run_folder(docs.sparkSession, "tokens")
    n = work.parts(work.text_size(docs), shard_bytes)
    ordered = (docs.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange(n, "doc_id")
               .sortWithinPartitions("doc_id", F.xxhash64("text")))
    ordered.mapInArrow(_writer(f"{folder}/shards", tokenizer_json, end_id), _MANIFEST) \
        .write.parquet(f"{folder}/manifest")
    return folder


def _reader(folder: str, paths: list[str], bases: list[int]):
    """Per batch of keys: the documents' ids, found through the shards' indexes."""

    @frees_memory
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        shard, index, number = None, None, None
        for batch in batches:
            shards = batch.column("shard").to_numpy()
            keys = batch.column("doc_id").fill_null(NULL_KEY).to_numpy()
            for current in np.unique(shards):
                if current != shard:
                    shard = current
                    with store.open_input_file(f"{root}/{paths[shard]}.npz") as file:
                        index = dict(np.load(io.BytesIO(file.read())))
                    number = KeyHash(index["sizes"], index["bits"])
                wanted = keys[shards == current]
                slot = number(wanted)
                found = (slot >= 0) & (index["fingerprints"][slot] == _fingerprints(wanted))
                wanted, slot = wanted[found], slot[found]
                copies = index["copies"][slot]
                document = np.repeat(index["first"][slot], copies) + (
                    np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies))
                starts, width = index["starts"], int(index["width"])
                with store.open_input_file(f"{root}/{paths[shard]}.ids") as file:
                    for a in range(0, len(document), 1000):
                        some = document[a:a + 1000]
                        ids = [file.read_at(int(starts[d + 1] - starts[d]) * width,
                                            int(starts[d]) * width) for d in some]
                        ids = [np.frombuffer(x, f"<u{width}").astype("<u4").tobytes() for x in ids]
                        own = np.repeat(wanted, copies)[a:a + 1000]
                        yield pa.RecordBatch.from_arrays([
                            pa.array(own, pa.int64(), mask=own == NULL_KEY),
                            pa.array(starts[some] + bases[shard], pa.int64()),
                            pa.array(starts[some + 1] - starts[some], pa.int64()),
                            pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    return read


def read_token_files(folder: str, keys: DataFrame) -> DataFrame:
    """The stored documents of the given ``doc_id`` values.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids`` (little-endian unsigned 32-bit integers). A repeated key is looked up
    once; a key that was never stored gives no row; a key stored more than once gives
    a row for each of its documents.
    """
    spark = keys.sparkSession
    manifest = spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest")
    shards = sorted(manifest.collect(), key=lambda r: r.first_key)  # one row for each shard
    schema = "doc_id long, start long, n_tokens long, ids binary"
    if not shards:
        return spark.createDataFrame([], schema)
    bases = np.cumsum([0, *(r.n_ids for r in shards)])[:-1].tolist()
    edges = np.array([r.first_key for r in shards])

    @F.arrow_udf("int")
    def shard_of(key: pa.Array) -> pa.Array:
        at = np.searchsorted(edges, key.fill_null(NULL_KEY).to_numpy(), "right") - 1
        return pa.array(np.maximum(at, 0), pa.int32())

    return (keys.select(F.col("doc_id").cast("long")).distinct()
            .withColumn("shard", shard_of("doc_id"))
            .repartitionById(len(shards), "shard")  # keys are few bytes: sizes would put all in one task
            .mapInArrow(_reader(f"{folder}/shards", [r.path for r in shards], bases), schema))
