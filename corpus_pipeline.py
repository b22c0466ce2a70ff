"""From raw documents to token files, in five stages.

1. languages: documents without any letter go; missing languages are filled in.
2. copies: of each group of near copies the document with the smallest id stays.
3. benchmark: documents that hold an item of the benchmark go.
4. mixture: documents are taken, left out or repeated until the sources meet their shares.
5. tokens: the rest is encoded and written as token files.

Each stage takes (spark, docs, folder) and returns a DataFrame; ``run`` writes it to the
shared folder, so a lost executor never costs more than the stage at hand.

Further columns are kept, whatever their names. Null and blank texts have no language and
leave in the first stage. Rows that repeat a ``doc_id`` leave or stay together. Every stage
gives no rows for an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm import contamination, corpus, languages, neighbours, work


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told; a missing language is the predicted one."""
    identify = languages.identifier(languages.learn_profiles(docs))
    found = docs.select(F.struct("*").alias("row"), identify("text").alias("found")).where(
        F.col("found.lang") != languages.UNKNOWN)
    lang = F.coalesce("row.lang", "found.lang").alias("lang")
    return found.select(*[lang if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns])


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group linked by a Jaccard similarity of 0.8."""
    groups = neighbours.link_components(docs, words=5, percent=80)
    # Most documents stay, so the others are the shorter list.
    copies = work.written(groups.where("doc_id <> component_id").select("doc_id"), "copies")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold 80 % of a benchmark item's shingles."""
    leaks = contamination.find_items(docs, corpus.table(spark, sf_dir, "benchmark"))
    found = work.written(leaks.select("doc_id").distinct(), "leaks")
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix says; one taken in part comes whole."""
    return corpus.mixed_documents(docs, share=1.5)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode and write all documents; one row for each, read back from the files."""
    return corpus.tokenized(docs)


STAGES = [
    ("languages", keep_languages),
    ("copies", drop_copies),
    ("benchmark", drop_leaks),
    ("mixture", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order, over the documents of a folder."""
    docs = corpus.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = work.written(stage(spark, docs, sf_dir), name)
    return docs
