"""Reading and writing page tables over JDBC, split into parallel id ranges.

A single JDBC connection reads a table in one task. Given a numeric partition
column, Spark instead opens ``num_partitions`` connections, each reading one
range of the column (rows with a null key go to the first range), so every row
is read exactly once whatever the number of ranges. When the bounds are not
given they are read first with one small ``MIN``/``MAX`` query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_partitioned(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str = "id",
    num_partitions: int = 8,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    properties: dict[str, str] | None = None,
    columns: list[str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``table`` over JDBC in ``num_partitions`` parallel ranges of ``partition_column``."""
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    if lower_bound is None or upper_bound is None:
        bounds_query = f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) bounds"
        row = spark.read.jdbc(url, bounds_query, properties=props).first()
        lo, hi = row[0], row[1]
        if lo is None:
            lo, hi = 0, 0
        lower_bound = int(lo) if lower_bound is None else lower_bound
        upper_bound = int(hi) + 1 if upper_bound is None else upper_bound
    df = spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=max(upper_bound, lower_bound + 1),
        numPartitions=num_partitions,
        properties=props,
    )
    return df.select(*columns) if columns else df


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "errorifexists",
    properties: dict[str, str] | None = None,
    batch_size: int = 10_000,
) -> None:
    """Write ``df`` to a database table over JDBC, one connection per partition."""
    props = {"batchsize": str(batch_size), **(properties or {})}
    df.write.jdbc(url, table, mode=mode, properties=props)


def read_pages_jdbc(
    spark: SparkSession, url: str, table: str, num_partitions: int = 8, properties: dict[str, str] | None = None
) -> DataFrame:
    """The page table (``id, text, keyword``) read over JDBC in parallel id ranges, every stored row once."""
    return read_jdbc_partitioned(
        spark, url, table, "id", num_partitions, properties=properties, columns=["id", "text", "keyword"]
    )
