"""Intermediate tables of multi-step operators, kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.session import new_run_dir

#: Rows of one id or digest each that may be sent to every executor, under 100 bytes each.
BROADCAST_ROWS = 1 << 20


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: later steps reuse the rows, and a lost executor costs no earlier step.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def beside(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """The narrow side of a join with texts: sent to all executors up to ``rows`` rows, so that the texts stay in place.

    Beyond that it is joined like any other table. ``df`` is counted for this, so it should be a saved one.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")
