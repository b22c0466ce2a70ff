"""The operators applied to the corpus tables with production parameters.

Each function takes the session and the folder that holds ``documents.parquet``,
the other corpus tables, and returns one row per document or page, or several per vector,
with digests instead of long texts where rows are compared between runs.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm import (
    contamination,
    languages,
    mixing,
    negatives,
    neighbours,
    passages,
    personal,
    tokenfiles,
    toxicity,
    whitening,
    work,
    wrappers,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words each document keeps after 13-word passages of earlier documents go."""
    kept = passages.remove_repeats(table(spark, folder, "documents"), min_words=13)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def tokenized(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``docs`` written as token-id files, each with the end id 2, and read back by key.

    ``tokenizer``: path of a tokenizer file; by default ``byte_bpe_50k.json`` in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    path = Path(tokenizer or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    folder = tokenfiles.write_token_files(docs, path.read_text(encoding="utf-8"), end_id=2)
    found = tokenfiles.read_token_files(folder, docs)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token-id files, read back by key."""
    return tokenized(table(spark, folder, "documents"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.85 of 4-word shingles."""
    return neighbours.link_components(table(spark, folder, "documents"), words=4, percent=85)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data spans of each document, as counts and positions."""
    found = personal.find_personal_data(table(spark, folder, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    base = F.filter("spans", lambda s: s["kind"].isin("email", "ip", "card", "phone"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, lambda k: k == F.lit(kind))).cast("long").alias(f"n_{kind}")
              for kind in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of it that they hold."""
    return contamination.find_items(table(spark, folder, "documents"),
                                    table(spark, folder, "benchmark"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document; a fourth of the documents is held out of the learning."""
    docs = table(spark, folder, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    identify = languages.identifier(languages.learn_profiles(docs.where("not held_out")))
    return docs.select("doc_id", "held_out", identify("text").alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"),
        F.col("found.score").alias("score"))


def count_words(text: Column) -> Column:
    """Number of words between blanks, tabs and line ends; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _goals(sized: DataFrame, share: float, weights: tuple[float, ...], repeats: int) -> list[tuple]:
    """Name, words and target of each source. Sources by code point, null last, have the
    given weights in turn."""
    sizes = mixing.source_sizes(sized)
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    goals = mixing.targets(sizes, {s: weights[i % len(weights)] for i, s in enumerate(ordered)},
                           share, repeats)
    return [(s, sizes[s], float(goals[s])) for s in ordered]


def mixture(docs: DataFrame, share: float, weights: tuple[float, ...] = (5, 2, 1),
            repeats: int = 2) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` of each document."""
    sized = work.written(docs.select("doc_id", F.array("source").alias("sources"),
                                     count_words(F.col("text")).alias("size")), "sizes")
    goals = _goals(sized, share, weights, repeats)
    taken = mixing.take_words(sized, {s: target for s, _, target in goals}, repeats)
    goal_rows = docs.sparkSession.createDataFrame(goals, "source string, source_size long, target double")
    return taken.join(goal_rows, F.col("sources")[0].eqNullSafe(goal_rows["source"])).select(
        "doc_id", "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame, share: float, weights: tuple[float, ...] = (5, 2, 1),
                    repeats: int = 2) -> DataFrame:
    """``docs`` as often as the mix takes them; one taken in part comes whole."""
    rows = docs.select("doc_id", F.array("source").alias("sources"),
                       count_words(F.col("text")).alias("size"), F.struct("*").alias("row"))
    sized = work.written(rows.drop("row"), "sizes")
    goals = {s: target for s, _, target in _goals(sized, share, weights, repeats)}
    taken = mixing.take_words(sized, goals, repeats, rows=rows).where("taken > 0")
    times = F.ceil(F.col("taken") / F.col("size")).cast("int")
    return taken.select("row", F.explode(F.sequence(F.lit(1), times))).select("row.*")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of half as many words again takes from each document."""
    return mixture(table(spark, folder, "documents"), share=1.5)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    texts = wrappers.main_texts(table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def toxic_documents(spark: SparkSession, folder: str, per_label: int = 200_000) -> DataFrame:
    """How likely each document is toxic; a fifth of the documents is held out of the learning.

    Learns from about ``per_label`` documents of each label at most, chosen by a hash of their id.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").select("doc_id", "toxic").where(
        F.col("toxic").isin(0, 1) & ~held_out)
    most = labels.groupBy("toxic").count().agg(F.max("count")).first()[0] or 1
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < (1 << 20) * per_label / most
    # At most about two times per_label ids are broadcast.
    judge = toxicity.learn_judge(docs.select("doc_id", "text").join(
        F.broadcast(labels.where(drawn)), "doc_id"))
    return docs.select("doc_id", held_out.alias("held_out"), judge("text").alias("found")).select(
        "doc_id", "held_out", F.col("found.score").alias("score"),
        (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
        F.size("found.passages").alias("n_passages"))


def _whole_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """Rows whose embedding has no null or non-finite entry, times ``scale`` and rounded down."""
    usable = F.col("embedding").isNotNull() & ~F.exists(
        "embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return rows.where(usable).withColumn("vector", F.transform(
        "embedding", lambda c: F.floor(c.cast("double") * scale).cast("long")))


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """For one vector in 50, rows of other labels that score just below its nearest of its own.

    One row in seven counts under the next label, so that labels hold rows of two clusters.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = _whole_vectors(table(spark, folder, "embeddings"), 256)
    return negatives.mine_negatives(rows.withColumn("label", moved).withColumn(
        "is_anchor", F.col("vec_id") % 50 == 0))


def whitened_embeddings(spark: SparkSession, folder: str, count: int = 32) -> DataFrame:
    """The first components of all embeddings, scaled to variance 1.

    ``deviation`` is n² times the squared distance from the mean, null if beyond a long.
    """
    rows = work.written(_whole_vectors(table(spark, folder, "embeddings"), 64).select(
        "vec_id", F.transform("vector", lambda c: c + 1_000_000).alias("vector")), "vectors")
    found = whitening.find_components(rows, count)
    if found is None or not len(found.variances):
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, "
                                     "whitened double, explained double, identity_error double")
    n = F.lit(found.n).cast("long")
    squares = F.zip_with("vector", F.lit(found.sums).cast("array<long>"),
                         lambda x, s: F.try_multiply(n * x - s, n * x - s))
    shares = F.lit((found.variances / found.total).tolist())
    error = whitening.identity_error(rows, found)
    return rows.select("vec_id", F.aggregate(squares, F.lit(0).cast("long"), F.try_add).alias("deviation"),
                       F.posexplode(whitening.whitener(found)("vector")).alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
        shares[F.col("place")].alias("explained"), F.lit(error).alias("identity_error"))
