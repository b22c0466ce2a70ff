"""Toxic passages as maximum-scoring segments of token log-odds.

Learning compares in how many toxic and clean texts each word occurs. Both counts get a
Dirichlet prior in proportion to the word's frequency in all texts, so a rare word has
log-odds near 0 until there is evidence. Words whose log-odds stand out form the lexicon.
All other words are neutral, and every word pays the same small toll. The toll makes the
scores the log-likelihood ratio of toxic and clean text, whose chance maxima follow an
extreme-value distribution with the scale 1.

A linear-time scan finds all maximal segments of a text: passages whose score neither
grows nor can be beaten by a part of them. ``n * size * exp(-score)`` passages of a score
are expected by chance in a clean text of n words. The least likely set of a text's best
passages is the text's evidence, and a logistic curve turns it into a probability. The
curve and ``size`` are learnt from texts that the lexicon has not seen.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.llm import work
from wardbook.llm.words import Words, slices, split_words

PRIOR = 0.1          # weight of the prior, as a share of the words seen
STANDS_OUT = 3.0     # standard errors from 0 that put a word into the lexicon
CHANCE = 0.01        # passages expected less often than this by chance are significant
PARTS = 4            # one part of the texts in so many calibrates, the others teach words
_STEPS = 10          # evidence is counted in tenths
_MOST = 100.0        # evidence beyond this is all the same


@dataclass(frozen=True)
class Lexicon:
    """Word hashes in ascending order, their log-odds, and what every word pays."""

    hashes: np.ndarray
    gains: np.ndarray
    toll: float


def maximal_passages(at: list[int], gains: list[float], toll: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (first word, last word, score), in text order.

    ``at``: places of the words with log-odds, ascending; ``gains``: their log-odds. Every
    word lowers the sum by ``toll``. Takes time in proportion to the number of places.
    """
    found: list[tuple[int, int, float, float, int]] = []  # first, last, sum before, after, link
    total = 0.0
    for place, gain in zip(at, gains, strict=True):
        before = total - place * toll
        total += gain
        after = total - (place + 1) * toll
        if after <= before:
            continue
        first = place
        while True:
            link = len(found) - 1
            while link >= 0 and found[link][2] >= before:  # those in between start even higher
                link = found[link][4]
            if link < 0 or found[link][3] >= after:
                break
            first, _, before, _, _ = found[link]
            del found[link:]
        found.append((first, place, before, after, link))
    return [(first, last, after - before) for first, last, before, after, _ in found]


def evidence(scores: list[float], n_words: int, size: float) -> float:
    """-log of the chance that a clean text of ``n_words`` has passages as good as the best ones.

    Takes the best, the best two and so on, and keeps the least likely set.
    """
    room = math.log(max(size * n_words, 1e-9))
    most, total = 0.0, 0.0
    for count, score in enumerate(sorted(scores, reverse=True), 1):
        if score <= room:
            break
        total += score - room
        most = max(most, total - (count - 1) * math.log(total) + math.lgamma(count + 1)
                   + math.lgamma(count))
    return min(most, _MOST)


def _hits(words: Words, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """Places of the lexicon's words among all words, and their log-odds."""
    if not len(lexicon.hashes):
        return np.zeros(0, np.int64), np.zeros(0)
    near = np.minimum(np.searchsorted(lexicon.hashes, words.hashes), len(lexicon.hashes) - 1)
    at = np.flatnonzero(lexicon.hashes[near] == words.hashes)
    return at, lexicon.gains[near[at]]


def _passages(column: pa.Array, lexicon: Lexicon) -> Iterator[tuple[Words, int, list]]:
    """The maximal passages of each text, with the words of its slice and its number there."""
    for start, stop in slices(column):
        words = split_words(column.slice(start, stop - start), lower=True, marks=True)
        at, gains = _hits(words, lexicon)
        cuts = np.searchsorted(at, words.first)
        for d in range(stop - start):
            own = slice(cuts[d], cuts[d + 1])
            yield words, d, maximal_passages((at[own] - words.first[d]).tolist(),
                                             gains[own].tolist(), lexicon.toll)


def _count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of a slice of texts, the toxic and the clean texts that hold it."""
    for batch in batches:
        toxic = np.asarray(batch.column("toxic"))
        for start, stop in slices(batch.column("text")):
            words = split_words(batch.column("text").slice(start, stop - start), lower=True, marks=True)
            text = np.repeat(np.arange(stop - start), words.counts)
            order = np.lexsort((text, words.hashes))
            hashes, text = words.hashes[order], text[order]
            new = np.ones(len(text), bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
            hashes, text = hashes[new], text[new]
            begins = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]) != 0)
            of_toxic = np.add.reduceat(toxic[start:stop][text], begins) if len(begins) else begins
            all_texts = np.diff(begins, append=len(text))
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[begins].view(np.int64)), pa.array(of_toxic.astype(np.int64)),
                 pa.array((all_texts - of_toxic).astype(np.int64))], ["word", "toxic", "clean"])


def learn_lexicon(texts: DataFrame) -> Lexicon:
    """Words that stand out in toxic texts. ``texts``: ``text`` and ``toxic`` (0 or 1), no nulls."""
    counts = work.written(texts.select("text", F.col("toxic").cast("long")).mapInArrow(
        _count_texts, "word long, toxic long, clean long").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "words")
    toxic, clean = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not toxic or not clean:
        return Lexicon(np.zeros(0, np.uint64), np.zeros(0), 0.0)
    usual = (F.col("toxic") + F.col("clean")) * (PRIOR / (toxic + clean))
    with_prior = counts.select("word", (F.col("toxic") + usual * toxic).alias("toxic"),
                               (F.col("clean") + usual * clean).alias("clean"))
    gain = F.log(F.col("toxic") / toxic) - F.log(F.col("clean") / clean)
    error = F.sqrt(1 / F.col("toxic") + 1 / F.col("clean"))
    rows = with_prior.select("word", gain.alias("gain"), (F.col("toxic") / toxic - F.col("clean") / clean)
                             .alias("excess")).where(gain >= STANDS_OUT * error).toPandas()
    hashes = rows["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return Lexicon(hashes[order], rows["gain"].to_numpy(float)[order],
                   math.log1p(rows["excess"].sum() / (1 + PRIOR)))


def _fit_curve(values: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> tuple[float, float]:
    """Logistic regression of counts on one value, by Newton steps; a weak prior keeps it finite."""
    design = np.stack([np.ones(len(values)), values], axis=1)
    curve, ridge = np.zeros(2), np.diag([1e-3, 1e-1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ curve, -500, 500)))
        slope = design.T @ (toxic - (toxic + clean) * p) - ridge @ curve
        bend = (design * ((toxic + clean) * p * (1 - p))[:, None]).T @ design + ridge
        step = np.linalg.solve(bend, slope)
        curve += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-9:
            break
    return float(curve[0]), float(curve[1])


def learn_judge(texts: DataFrame) -> Callable[[Column], Column]:
    """A function of a text column that finds toxic passages, learnt from labelled texts.

    ``texts`` needs ``text`` and ``toxic`` (1 toxic, 0 clean); other columns are ignored, and
    so are rows with a null in either. Texts stored several times count once. All texts
    stand for a bounded sample: the lexicon travels to every task.

    The function gives a struct of ``score``, the probability that the text is toxic, and
    ``passages``, its significant passages with ``start`` and ``end`` (code points, end
    exclusive) and ``score``. Null and empty texts get the score of a text without evidence.
    Without texts of both labels nothing is toxic: all scores are 0.
    """
    known = work.written(texts.where("text is not null and toxic in (0, 1)").groupBy("text").agg(
        F.max("toxic").cast("int").alias("toxic")).withColumn(
        "part", F.pmod(F.xxhash64("text"), F.lit(PARTS)).cast("int")), "labelled")
    lexicon = learn_lexicon(known.where("part > 0"))

    def score_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(int(words.counts[d]), [score for _, _, score in passages])
                     for words, d, passages in _passages(batch.column("text"), lexicon)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array([n for n, _ in found], pa.int64()),
                 pa.array([s for _, s in found], pa.list_(pa.float64()))], ["toxic", "n_words", "scores"])

    scored = work.written(known.where("part = 0").select("text", "toxic").mapInArrow(
        score_texts, "toxic int, n_words long, scores array<double>"), "scored")
    best = F.coalesce(F.array_max("scores"), F.lit(0.0))
    chance = scored.where("toxic = 0").agg(F.count("*"), F.sum(F.col("n_words") * F.exp(-best))).first()
    size = chance[0] / chance[1] if chance[1] else 1.0

    @F.arrow_udf("double")
    def weigh(scores: pa.Array, n_words: pa.Array) -> pa.Array:
        return pa.array([evidence(s, n, size) for s, n in
                         zip(scores.to_pylist(), n_words.to_pylist(), strict=True)], pa.float64())

    counts = scored.groupBy(F.round(weigh("scores", "n_words") * _STEPS).alias("value")).agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).sort("value").toPandas()
    both = len(lexicon.hashes) and counts["toxic"].sum() and counts["clean"].sum()
    level, slope = _fit_curve(*(counts[c].to_numpy(float) / (_STEPS if c == "value" else 1)
                                for c in ("value", "toxic", "clean"))) if both else (-math.inf, 0.0)

    @F.arrow_udf("struct<score:double,passages:array<struct<start:long,end:long,score:double>>>")
    def judge(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            rows = []
            for words, d, passages in _passages(column, lexicon):
                n = int(words.counts[d])
                weight = evidence([score for _, _, score in passages], n, size)
                rows.append({"score": 1 / (1 + math.exp(min(700.0, -level - slope * weight))),
                             "passages": [_located(words, d, p) for p in passages
                                          if size * n * math.exp(-p[2]) < CHANCE]} if both else
                            {"score": 0.0, "passages": []})
            yield pa.array(rows, _JUDGED)

    return judge


_JUDGED = pa.struct([("score", pa.float64()), ("passages", pa.list_(pa.struct(
    [("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])))])


def _located(words: Words, d: int, passage: tuple[int, int, float]) -> dict:
    """A passage with the code points where it starts and ends in its text."""
    begin = words.bounds[d]
    start, end = words.starts[words.first[d] + passage[0]], words.ends[words.first[d] + passage[1]]
    before, inside = ((words.data[a:b] & 0xC0 != 0x80).sum() for a, b in ((begin, start), (start, end)))
    return {"start": int(before), "end": int(before + inside), "score": passage[2]}
