"""CSV extracts: comma-separated files with a header, UTF-8 (byte-order mark allowed), any line ends.

Columns are bound by header name, not position, then typed with the table's
raw schema.  Quoted fields may hold commas, doubled quotes and line breaks;
``multi_line`` keeps such breaks inside one row (it makes a file one split,
so it is only turned on for free-text tables).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.model import MISSING_TOKENS, PROBLEM_TYPE, RAW_SCHEMAS, SEQ, UNREADABLE

BOM = "\ufeff"
FREE_TEXT_TABLES = ("reviews",)


def read_csv_extract(spark: SparkSession, path: str, table: str, multi_line: bool | None = None) -> DataFrame:
    """One table's CSV files, typed, with the position of each row and its unreadable values.

    A value that can't be read as its column's type becomes NULL and is listed
    with its text in ``_unreadable``; a load quarantines such rows.  Missing
    tokens in typed columns are plain NULLs.  ``_seq`` orders rows as in the
    files: by file and block, then by row.
    """
    ml = table in FREE_TEXT_TABLES if multi_line is None else multi_line
    raw = (spark.read.option("header", True).option("inferSchema", False).option("escape", '"')
           .option("multiLine", ml).option("encoding", "UTF-8")
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    renamed = raw.toDF(*[c.lstrip(BOM) for c in raw.columns])
    fields = [f.strip().split(" ", 1) for f in RAW_SCHEMAS[table].split(", ")]
    missing = [n for n, _ in fields if n not in renamed.columns]
    if missing:
        raise ValueError(f"{table}: header lacks {missing}")
    typed = {n: F.col(n) if t == "string" else F.col(n).try_cast(t) for n, t in fields}
    unreadable = [F.when(typed[n].isNull() & ~F.col(n).isin(list(MISSING_TOKENS)), F.struct(F.lit(n).alias("column"), F.col(n).alias("value")))
                  for n, t in fields if t != "string"]
    listed = F.array_compact(F.array(*unreadable)) if unreadable else F.array()
    block = F.lpad(F.col("_metadata.file_block_start").cast("string"), 20, "0")
    seq = F.struct(F.concat_ws(":", "_metadata.file_path", block).alias("file"), F.monotonically_increasing_id().alias("row"))
    return renamed.select(*[c.alias(n) for n, c in typed.items()], listed.cast(PROBLEM_TYPE).alias(UNREADABLE), seq.alias(SEQ))
