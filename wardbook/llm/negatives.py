"""Hard negatives by exact inner products of whole-number vectors.

Scores are matrix products in a residue number system: both matrices are reduced modulo
several small primes, whose products float32 arithmetic gives exactly, and Chinese
remaindering puts the signed scores together again. There are as many primes as the
longest vectors need.

Anchors meet all rows in cells: rows and anchors are dealt into groups of bounded size,
and each pair of groups is one cell. A cell keeps only its best few rows for each anchor,
and the best of all cells are kept at the end. A first pass finds the positives of each
anchor, a second one the negatives in the window below each positive's score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.llm import work

PRIMES = (251, 241, 239, 233, 229, 227, 223)
LARGEST_SCORE = 1 << 52
GROUP = 8192         # rows, and anchors, of a cell
_ANCHORS = 256       # anchors of a cell at a time
_INNER = 1024        # 1024 products of remainders up to 125 stay below 2**24
_NONE = np.iinfo(np.int64).min


def exact_products(a: np.ndarray, b: np.ndarray, bound: int) -> np.ndarray:
    """``a @ b.T`` of whole numbers, for products of at most ``bound`` in size."""
    total, modulus = np.zeros((len(a), len(b)), np.int64), 1
    for prime in PRIMES:
        half = prime // 2
        left, right = (((x + half) % prime - half).astype(np.float32) for x in (a, b))
        found = np.zeros((len(a), len(b)), np.int64)
        for k in range(0, a.shape[1], _INNER):
            found += (left[:, k:k + _INNER] @ right[:, k:k + _INNER].T).astype(np.int64)
        # The number below modulus * prime that has all remainders so far.
        total += (found - total) % prime * pow(modulus, -1, prime) % prime * modulus
        modulus *= prime
        if modulus > 2 * bound:
            return np.where(total > modulus // 2, total - modulus, total)
    raise ValueError(f"inner products up to {bound} are too large")


def _best(scores: np.ndarray, allowed: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The ``count`` highest allowed scores of each line, as (lines, columns); first ones first."""
    left = np.where(allowed, scores, _NONE)
    lines = np.arange(len(left))
    for _ in range(min(count, left.shape[1])):
        at = left.argmax(axis=1)
        some = left[lines, at] != _NONE
        yield lines[some], at[some]
        left[lines, at] = _NONE


_FOUND = "anchor long, positive int, number long, vec_id long, score long"
_FOUND_SCHEMA = pa.schema([("anchor", pa.int64()), ("positive", pa.int32()), ("number", pa.int64()),
                           ("vec_id", pa.int64()), ("score", pa.int64())])
_Windows = list[tuple[int, np.ndarray]]


def _matrix(rows: pa.Table) -> np.ndarray:
    return rows.column("vector").combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


def _search(bound: int, count: int, allowed: Callable[[pa.Table, pa.Table, np.ndarray], _Windows]):
    """Searches a cell: the ``count`` best rows of each window that ``allowed`` gives."""
    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = [[np.zeros(0, np.int64)] for _ in _FOUND_SCHEMA]
        if len(rows) and len(anchors):
            rows = rows.sort_by([("vec_id", "ascending"), ("number", "ascending")])
            matrix, ids, numbers = _matrix(rows), rows["vec_id"].to_numpy(), rows["number"].to_numpy()
            for start in range(0, len(anchors), _ANCHORS):
                some = anchors.slice(start, _ANCHORS)
                scores = exact_products(_matrix(some), matrix, bound)
                for positive, window in allowed(some, rows, scores):
                    for line, at in _best(scores, window, count):
                        for column, values in zip(found, (
                                some["number"].to_numpy()[line], np.full(len(line), positive),
                                numbers[at], ids[at], scores[line, at]), strict=True):
                            column.append(values)
        return pa.Table.from_arrays([pa.array(np.concatenate(c)).cast(t.type) for c, t in
                                     zip(found, _FOUND_SCHEMA, strict=True)], schema=_FOUND_SCHEMA)

    return search


def _same_label(anchors: pa.Table, rows: pa.Table) -> np.ndarray:
    return anchors["label"].to_numpy()[:, None] == rows["label"].to_numpy()[None, :]


def _positives(anchors: pa.Table, rows: pa.Table, scores: np.ndarray) -> _Windows:
    itself = anchors["number"].to_numpy()[:, None] == rows["number"].to_numpy()[None, :]
    return [(0, _same_label(anchors, rows) & ~itself)]


def _negatives(low: int, high: int) -> Callable[[pa.Table, pa.Table, np.ndarray], _Windows]:
    def windows(anchors: pa.Table, rows: pa.Table, scores: np.ndarray) -> _Windows:
        other = ~_same_label(anchors, rows)
        goals = anchors["goals"].to_pylist()
        found = []
        for positive in range(max(map(len, goals))):
            least, most = (np.array([[f(g[positive])] if positive < len(g) else [none] for g in goals])
                           for f, none in ((lambda s: -(-low * s // 100), 0), (lambda s: high * s // 100, -1)))
            found.append((positive, other & (scores >= least) & (scores <= most)))
        return found

    return windows


def _in_cells(rows: DataFrame, anchors: DataFrame, groups: tuple[int, int], search) -> DataFrame:
    """``search`` over every pair of a group of rows and a group of anchors."""
    of_rows, of_anchors = groups
    row_cells = F.transform(F.sequence(F.lit(0), F.lit(of_anchors - 1)),
                            lambda a: a * of_rows + F.pmod("number", F.lit(of_rows)))
    anchor_cells = F.transform(F.sequence(F.lit(0), F.lit(of_rows - 1)),
                               lambda r: F.pmod(F.xxhash64("number"), F.lit(of_anchors)) * of_rows + r)
    return rows.withColumn("cell", F.explode(row_cells)).groupBy("cell").cogroup(
        anchors.withColumn("cell", F.explode(anchor_cells)).groupBy("cell")).applyInArrow(search, _FOUND)


def _first(found: DataFrame, count: int) -> DataFrame:
    """The best ``count`` rows for each anchor and positive, with their ``place`` from 1."""
    order = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "vec_id", "number")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count)


def mine_negatives(vectors: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50,
                   high: int = 95) -> DataFrame:
    """Rows of other labels that score just below the positives of each anchor.

    ``vectors``: ``vec_id``, ``label``, ``vector`` (whole numbers, all of one length) and
    ``is_anchor``; other columns are ignored. Rows with a null in any of these or within the
    vector take no part. Rows with the same ``vec_id`` are rows of their own.

    An anchor's positives are the ``positives`` other rows of its label with the highest inner
    product. For each, the result has the ``negatives`` best rows of other labels among those
    that score ``low`` to ``high`` percent of the positive's score. Equal scores come in the
    order of ``vec_id``. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``. Inner products may reach 2**52.
    An anchor without positives or negatives has no rows, and empty tables give none.
    """
    rows = work.written(vectors.select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"),
        F.col("vector").cast("array<long>").alias("vector"), "is_anchor").where(
        "vec_id is not null and label is not null and is_anchor is not null "
        "and vector is not null and not exists(vector, x -> x is null)")
        .withColumn("number", F.monotonically_increasing_id()), "vectors")
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    count, anchor_count, longest = rows.agg(
        F.count("*"), F.count_if("is_anchor"), F.coalesce(F.max(squares), F.lit(0.0))).first()
    if longest > LARGEST_SCORE:
        raise ValueError(f"inner products up to {longest:.3g} are too large")
    bound = int(longest) + 1
    groups = work.parts(count, GROUP), work.parts(anchor_count, GROUP)
    anchors = work.written(rows.where("is_anchor").drop("is_anchor"), "anchors")
    rows = rows.drop("is_anchor")

    near = work.written(_first(_in_cells(rows, anchors, groups, _search(bound, positives, _positives)),
                               positives), "positives")
    # An anchor has at most ``positives`` of them.
    goals = near.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("place", "score"))).alias("goals"))
    aimed = anchors.join(goals.select(F.col("anchor").alias("number"), F.col("goals.score").alias("goals")),
                         "number")
    hard = _first(_in_cells(rows, aimed, groups, _search(bound, negatives, _negatives(low, high))), negatives)
    names = anchors.select(F.col("number").alias("anchor"), F.col("vec_id").alias("anchor_id"))
    chosen = near.select("anchor", (F.col("place") - 1).alias("positive"), F.col("vec_id").alias("positive_id"),
                         F.col("score").alias("positive_score"))
    return hard.join(chosen, ["anchor", "positive"]).join(names, "anchor").select(
        "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
