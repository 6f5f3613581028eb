"""Reading raw extracts.

Each extract is a file or folder inside a source folder, named after its table
with the ending ``.parquet`` or, where there is none, ``.csv``.  Reads add
``_seq``: the row's position in file order (file path, then row index inside
the file), which later decides which duplicate comes first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.model import RAW_NAME, RAW_SCHEMAS, SEQ, TABLES, UNREADABLE
from marketlake.sources import fs
from marketlake.sources.csv import read_csv_extract


def extract_path(src_dir: str, table: str) -> str:
    """Path of a table's Parquet extract; ``table`` is a stored name or a raw name."""
    raw = RAW_NAME.get(table, table)
    return f"{src_dir.rstrip('/')}/{raw}.parquet"


def found_path(spark: SparkSession, src_dir: str, table: str) -> str:
    """Path of a table's extract: its CSV file or folder if only that exists, else the Parquet path."""
    path = extract_path(src_dir, table)
    as_csv = path.removesuffix(".parquet") + ".csv"
    return as_csv if not fs.exists(spark, path) and fs.exists(spark, as_csv) else path


def read_extract(spark: SparkSession, src_dir: str, table: str, with_seq: bool = True) -> DataFrame:
    """One raw extract with its declared raw schema, optionally with its file-order position.

    Giving the schema avoids a footer-inference pass over the files.
    """
    stored_name = {v: k for k, v in RAW_NAME.items()}.get(table, table)
    path = found_path(spark, src_dir, table)
    if path.endswith(".csv"):
        df = read_csv_extract(spark, path, stored_name)
        return df if with_seq else df.drop(SEQ, UNREADABLE)
    df = spark.read.schema(RAW_SCHEMAS[stored_name]).parquet(path)
    if with_seq:
        df = df.withColumn(SEQ, F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")))
    return df


def read_extracts(spark: SparkSession, src_dir: str, with_seq: bool = True) -> dict[str, DataFrame]:
    """All nine raw extracts keyed by stored table name."""
    return {t: read_extract(spark, src_dir, t, with_seq) for t in TABLES}
