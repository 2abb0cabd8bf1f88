"""Reading a relational table or query into the cluster in parallel ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str | None = None,
    query: str | None = None,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int | None = None,
    fetch_size: int = 10000,
    **connection,
) -> DataFrame:
    """Load ``table`` (or the result of ``query``) over JDBC.

    Connection options such as ``user``, ``password`` and ``driver`` come
    from the caller and are never fixed here.  With a numeric or date
    ``partition_column`` and its bounds, the read is split into
    ``num_partitions`` ranges read in parallel; the bounds only set the
    stride, so every row is read exactly once either way.  A query is
    wrapped as a subquery so that the ranges still apply to it.
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    source = table if table is not None else f"({query}) listpanel_query"
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", source).option("fetchsize", fetch_size)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partition column needs lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", num_partitions)
        )
    for k, v in connection.items():
        reader = reader.option(k, v)
    return reader.load()
