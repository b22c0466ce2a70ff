"""Order-independent fingerprints of documents, built from their paragraphs.

Every paragraph (a line that is not empty) hashes to a vector of 128 lanes of +1 or
-1. A document's fingerprint is the sum of its paragraphs' vectors, lane by lane
modulo 2**16, after the number of paragraphs modulo 2**16. So

* documents with the same paragraphs in any order have equal fingerprints;
* a paragraph is added or taken out by adding or subtracting its own fingerprint,
  without reading the rest of the document;
* the squared distance of two fingerprints estimates how many paragraphs they do
  not share, which gives a likeness from 0 to 1.

All functions work on columns and need no shuffle.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from wardbook.llm.words import hash_ranges, mix, slices, text_bytes

LANES = 128


def _vectors(column: pa.Array) -> np.ndarray:
    """One row of LANES + 1 numbers for each text."""
    out = np.zeros((len(column), LANES + 1), np.uint16)
    for start, stop in slices(column):
        data, bounds = text_bytes(column.slice(start, stop - start))
        edge = np.zeros(len(data) + 1, bool)
        edge[bounds] = True
        line = data == 0x0A
        edge[:-1] |= line
        edge[1:] |= line
        edges = np.flatnonzero(edge)
        starts, ends = edges[:-1], edges[1:]
        real = ~line[starts] if len(starts) else np.zeros(0, bool)
        starts, ends = starts[real], ends[real]
        hashes = hash_ranges(data, starts, ends)
        for a in range(0, len(hashes), 1 << 16):
            some = hashes[a:a + (1 << 16)]
            wide = np.stack([mix(some + np.uint64(k)) for k in (1, 2)], axis=1)
            lanes = np.unpackbits(wide.view(np.uint8), axis=1).astype(np.uint16) * 2 - 1
            owner = np.searchsorted(bounds, starts[a:a + (1 << 16)], "right") - 1
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            own = out[start:stop]
            own[owner[first], 1:] += np.add.reduceat(lanes, first, axis=0, dtype=np.uint16)
            own[:, 0] += np.bincount(owner, minlength=stop - start).astype(np.uint16)
    return out


def _packed(vectors: np.ndarray) -> pa.Array:
    return pa.array([base64.b64encode(x.tobytes()).decode() for x in vectors.astype("<u2")],
                    pa.string())


def _unpacked(column: pa.Array) -> np.ndarray:
    raw = b"".join(base64.b64decode(x) for x in column.to_pylist())
    return np.frombuffer(raw, "<u2").reshape(len(column), LANES + 1)


@F.arrow_udf(StringType())
def fingerprint(text: pa.Array) -> pa.Array:
    """The fingerprint of each text. Null, empty and blank-line texts have the zero fingerprint."""
    return _packed(_vectors(text))


@F.arrow_udf(StringType())
def with_paragraphs(known: pa.Array, added: pa.Array) -> pa.Array:
    """Fingerprints after the paragraphs of ``added`` joined the documents."""
    return _packed(_unpacked(known) + _vectors(added))


@F.arrow_udf(StringType())
def without_paragraphs(known: pa.Array, removed: pa.Array) -> pa.Array:
    """Fingerprints after the paragraphs of ``removed`` left the documents."""
    return _packed(_unpacked(known) - _vectors(removed))


@F.arrow_udf(DoubleType())
def likeness(one: pa.Array, other: pa.Array) -> pa.Array:
    """Estimated share of common paragraphs, 0 to 1: twice the common ones by all.

    Equal fingerprints give 1, two empty documents included.
    """
    a, b = _unpacked(one), _unpacked(other)
    apart = ((a - b)[:, 1:].astype(np.int16).astype(np.float64) ** 2).mean(axis=1)
    both = a[:, 0].astype(np.float64) + b[:, 0]
    return pa.array(np.clip(1 - apart / np.maximum(both, 1), 0, 1))
