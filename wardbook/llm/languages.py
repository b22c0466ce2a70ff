"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. An n-gram of three letters binds the
vectors of its letters, each rotated by its place, by multiplication. A text is the sum
(bundle) of its n-grams' vectors, and a language is the sum of its texts' unit vectors.
A text gets the language whose profile has the largest cosine with it.

Letters are lower-cased; all characters between two words count as one boundary mark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.llm.words import SMALL_SLICE_BYTES, free_memory, frees_memory, mix, slices, text_bytes

LANES = 1024
UNKNOWN = "und"
PARTS = 256


def _letter_vectors(letters: np.ndarray) -> np.ndarray:
    """Random vectors of +1 and -1, fixed by the code point."""
    seeds = letters.astype(np.uint64)[:, None] * np.uint64(LANES) + np.arange(LANES // 64,
                                                                             dtype=np.uint64)
    bits = np.unpackbits(mix(seeds).view(np.uint8).reshape(len(letters), -1), axis=1)
    return bits.astype(np.int8) * 2 - 1


def _letters(data: np.ndarray, bounds: np.ndarray):
    """Lower-cased letters of all texts (0: boundary), the text of each, and the alphabet."""
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), "<u4")
    begins = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[bounds]
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(begins))[:len(points)]
    seen = np.flatnonzero(np.bincount(points))
    small = [chr(p).lower()[0] if chr(p).isalpha() else "" for p in seen.tolist()]
    alphabet = sorted({ord(c) for c in small if c})
    number = {chr(p): i + 1 for i, p in enumerate(alphabet)}
    table = np.zeros(seen[-1] + 1 if len(seen) else 1, np.int64)
    table[seen] = [number.get(c, 0) for c in small]
    return table[points[:len(text)]], text, np.array([0, *alphabet])


def text_vectors(column: pa.Array) -> np.ndarray:
    """The bundle of each text's n-grams; all zero for a text without a letter."""
    data, bounds = text_bytes(column)
    symbols, text, alphabet = _letters(data, bounds)
    edge = np.diff(text, prepend=-1) != 0
    keep = (symbols > 0) | edge
    keep[1:] |= symbols[:-1] > 0          # one boundary mark after each word
    symbols, text = symbols[keep], text[keep]
    symbols = np.concatenate([[0], symbols, [0]])
    text = np.concatenate([[-1], text, [-1]])
    whole = (symbols[1:-1] > 0)
    before = np.where(text[:-2] == text[1:-1], symbols[:-2], 0)[whole]
    after = np.where(text[2:] == text[1:-1], symbols[2:], 0)[whole]
    size = len(alphabet)
    grams = (before * size + symbols[1:-1][whole]) * size + after
    distinct, gram = np.unique(grams, return_inverse=True)
    letters = _letter_vectors(alphabet)
    rotated = np.roll(letters, 1, axis=1), np.roll(letters, 2, axis=1)
    out = np.zeros((len(column), LANES), np.float32)
    of = text[1:-1][whole]
    order = np.argsort(gram, kind="stable") if len(distinct) > 8192 else slice(None)
    gram, of = gram[order], of[order]
    for start in range(0, len(distinct), 8192):  # a block of n-grams at a time bounds the memory
        some = distinct[start:start + 8192]
        a, b = (0, len(gram)) if len(distinct) <= 8192 else np.searchsorted(
            gram, [start, start + len(some)])
        counts = np.bincount(of[a:b] * len(some) + gram[a:b] - start,
                             minlength=len(column) * len(some)).reshape(len(column), len(some))
        bound = (rotated[1][some // size // size] * rotated[0][some // size % size]
                 * letters[some % size])
        out += counts.astype(np.float32) @ bound.astype(np.float32)
    return out


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _profile(texts: pa.Table) -> pa.Table:
    total = np.zeros(LANES)
    column = texts.column("text").combine_chunks()
    for start, stop in slices(column, SMALL_SLICE_BYTES):
        total += _unit(text_vectors(column.slice(start, stop - start))).sum(axis=0)
    free_memory()
    return pa.table({"lang": texts.column("lang")[:1], "profile": [total.tolist()]},
                    schema=pa.schema([("lang", pa.string()), ("profile", pa.list_(pa.float64()))]))


def learn_profiles(docs: DataFrame, per_language: int = 2000) -> dict[str, list[float]]:
    """Profiles of all languages in ``docs`` (columns ``doc_id``, ``text`` and ``lang``).

    Each is learnt from at most ``per_language`` texts, chosen by a hash of ``doc_id``. Rows
    without language, text or ``doc_id`` are not learnt from.
    """
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = (docs.where("lang is not null and text is not null and doc_id is not null")
              .select("doc_id", "lang", F.pmod(F.crc32(F.col("doc_id").cast("string")),
                                               F.lit(PARTS)).alias("part")))
    for group in (["lang", "part"], ["lang"]):  # parts first: a language may hold most rows
        place = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
        chosen = chosen.withColumn("place", place).where(F.col("place") <= per_language)
    chosen = chosen.select("doc_id", "lang")
    # At most per_language ids for each language are broadcast.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    found = sample.select("lang", "text").groupBy("lang").applyInArrow(
        _profile, "lang string, profile array<double>")
    return {r.lang: r.profile for r in found.collect() if any(r.profile)}


def identifier(profiles: dict[str, list[float]]) -> Callable[[Column], Column]:
    """A function of a text column that gives a struct of ``lang`` and ``score``.

    The score is the cosine with the language's profile, 0 at least. A text that is null
    or has no letter is ``und`` with score 0, and so is every text if there are no profiles.
    """
    names = sorted(profiles)
    matrix = _unit(np.array([profiles[n] for n in names]).reshape(-1, LANES)).T.astype(np.float32)

    @F.arrow_udf("struct<lang:string,score:double>")
    @frees_memory
    def identify(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            langs, scores = [], []
            for start, stop in slices(column, SMALL_SLICE_BYTES):
                vectors = text_vectors(column.slice(start, stop - start))
                if not names:
                    vectors = vectors[:, :0]
                near = _unit(vectors) @ matrix if names else np.zeros((stop - start, 1))
                known = np.any(vectors, axis=1)
                best = near.argmax(axis=1)
                langs += [names[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
                scores.append(np.where(known, np.clip(near.max(axis=1), 0, 1), 0.0))
            yield pa.StructArray.from_arrays(
                [pa.array(langs, pa.string()),
                 pa.array(np.concatenate([*scores, np.zeros(0)]), pa.float64())],
                ["lang", "score"])

    # Spark would run a deterministic function once more for each filter on its result.
    return identify.asNondeterministic()
