"""Shared folders and sizes for the corpus jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.config import storage_root


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder of this run under the cluster's shared checkpoint folder."""
    return f"{storage_root(spark)}/corpus/{job}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared folder and read back: lineage ends there.

    Python workers get few rows at a time meanwhile, since texts may be long.
    """
    folder, conf = run_folder(df.sparkSession, job), df.sparkSession.conf
    before = conf.get(BATCH_ROWS)
    conf.set(BATCH_ROWS, "500")
    try:
        df.write.parquet(folder)
    finally:
        conf.set(BATCH_ROWS, before)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def text_size(docs: DataFrame, column: str = "text") -> int:
    """Bytes of text in all rows."""
    return docs.agg(F.sum(F.octet_length(column)).cast("long")).first()[0] or 0


def parts(size: int, each: int) -> int:
    """How many parts of ``each`` bytes hold ``size`` bytes."""
    return max(1, -(-size // each))
