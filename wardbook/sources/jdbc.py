"""Parallel transfer between the hospital tables and a relational database.

Reads split the key range into ``num_partitions`` slices, one query and one
connection per task, so a large table is pulled in parallel rather than
through one cursor. Credentials come from the caller; nothing is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardbook.sources.tables import TABLES


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int = 64,
                    db_table: str | None = None) -> DataFrame:
    """Read ``table`` over JDBC, split on ``partition_column`` between the bounds.

    A read without bounds goes through a single connection, so it must be asked for with
    ``num_partitions=1``. The result is cast to the table's declared schema. Filters and
    column selections applied afterwards are pushed into each slice's query.
    """
    spec = TABLES[table]
    source = db_table or table
    if num_partitions == 1:
        df = spark.read.jdbc(url, source, properties=properties)
    elif None in (partition_column, lower_bound, upper_bound):
        raise ValueError("a parallel read needs partition_column, lower_bound and upper_bound")
    else:
        df = spark.read.jdbc(url, source, column=partition_column, lowerBound=lower_bound,
                             upperBound=upper_bound, numPartitions=num_partitions,
                             properties=properties)
    lower = {c.lower(): c for c in df.columns}
    return df.select(*[df[lower[f.name.lower()]].cast(f.dataType).alias(f.name)
                       for f in spec.schema.fields if f.name.lower() in lower])


def write_jdbc_table(df: DataFrame, url: str, db_table: str, properties: dict,
                     mode: str = "append", batch_size: int = 10000,
                     num_partitions: int | None = None) -> None:
    """Write ``df`` over JDBC with batched inserts from each task.

    ``num_partitions`` caps the number of concurrent connections.
    """
    out = df.coalesce(num_partitions) if num_partitions else df
    props = dict(properties)
    props.setdefault("batchsize", str(batch_size))
    out.write.jdbc(url, db_table, mode=mode, properties=props)
