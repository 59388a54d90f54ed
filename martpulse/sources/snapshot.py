"""Reading a source table in parallel slices of its id.

Database tables are read over JDBC as ``slices`` range predicates on an id
column, one task each. The first slice is open below (and takes null ids)
and the last open above, so rows outside the assumed bounds are still read
exactly once. The same slicing applies to a Parquet copy, where each slice's
filter is pushed down to the row-group statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martpulse.session import prepare


def id_slices(column: str, lower: int, upper: int, slices: int) -> list[str]:
    """``slices`` SQL predicates covering every value of ``column``, nulls included, exactly once."""
    if slices < 1:
        raise ValueError("slices must be at least 1")
    if slices == 1 or upper <= lower:
        return [f"{column} IS NULL OR {column} IS NOT NULL"]
    stride = max(1, (upper - lower) // slices)
    bounds = [lower + i * stride for i in range(1, slices)]
    preds = [f"{column} < {bounds[0]} OR {column} IS NULL"]
    preds += [f"{column} >= {a} AND {column} < {b}" for a, b in zip(bounds, bounds[1:])]
    preds.append(f"{column} >= {bounds[-1]}")
    return preds


def read_parquet_in_slices(spark: SparkSession, path: str, column: str, lower: int | None, upper: int | None,
                           slices: int) -> DataFrame:
    """A Parquet table read as a union of id-range slices; a bound that is None is taken from the table."""
    prepare(spark)
    base = spark.read.parquet(path)
    if lower is None or upper is None:
        least, most = base.agg(F.min(column), F.max(column)).first()
        lower = (least or 0) if lower is None else lower
        upper = (most or 0) if upper is None else upper
    parts = [base.where(p) for p in id_slices(column, lower, upper, slices)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionAll(p)
    return out


def read_jdbc_in_slices(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
                        slices: int, properties: dict[str, str] | None = None) -> DataFrame:
    """A database table read over JDBC, one connection per id-range slice."""
    prepare(spark)
    return spark.read.jdbc(url, table, predicates=id_slices(column, lower, upper, slices),
                           properties=properties or {})


def append_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 100, writers: int = 4,
                properties: dict[str, str] | None = None) -> None:
    """Append rows to a database table over JDBC, ``writers`` connections, ``batch_size`` rows per insert.

    Not transactional across writers: use it where the table tolerates a
    partial batch being retried, or write to Parquet with ``write_batch``.
    """
    (
        df.coalesce(writers)
        .write.mode("append")
        .option("batchsize", batch_size)
        .jdbc(url, table, properties=properties or {})
    )
