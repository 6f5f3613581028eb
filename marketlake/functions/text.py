"""Text expressions: missing tokens, postal prefixes and city names."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.model import MISSING_TOKENS, PREFIX_WIDTH


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sql_string(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def null_if_missing_sql(name: str, tokens=MISSING_TOKENS) -> str:
    listed = ", ".join(sql_string(t) for t in tokens)
    return f"CASE WHEN {quote(name)} IN ({listed}) THEN NULL ELSE {quote(name)} END"


def zip_pad_sql(value_sql: str, width: int = PREFIX_WIDTH) -> str:
    return f"CASE WHEN length({value_sql}) < {width} THEN lpad({value_sql}, {width}, '0') ELSE {value_sql} END"


def null_if_missing(c: str | Column, tokens=MISSING_TOKENS) -> Column:
    """NULL when the value equals a missing token exactly, else the value unchanged."""
    if isinstance(c, str):
        return F.expr(null_if_missing_sql(c, tokens))
    return F.when(~c.isin(list(tokens)), c)


def zip_pad(c: str | Column, width: int = PREFIX_WIDTH) -> Column:
    """Left-pad with '0' to ``width`` characters; longer text is never cut."""
    if isinstance(c, str):
        return F.expr(zip_pad_sql(quote(c), width))
    return F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)


def padded_prefix(name: str, width: int = PREFIX_WIDTH) -> Column:
    """Missing tokens to NULL, then left-padded to ``width`` (one expression)."""
    return F.expr(zip_pad_sql(f"({null_if_missing_sql(name)})", width))


def is_valid_prefix(padded: str | Column, width: int = PREFIX_WIDTH) -> Column:
    """True when the padded prefix is exactly ``width`` ASCII digits (NULL for NULL)."""
    # the length too: "$" also matches before a final line break
    return _col(padded).rlike(f"^[0-9]{{{width}}}$") & (F.length(_col(padded)) == width)


def canonical_city(c: str | Column) -> Column:
    """Canonical city spelling: case, accents and surrounding or repeated blanks ignored.

    Trims, collapses white-space runs to one space, lower-cases by Unicode
    rules, decomposes (NFD) and drops combining marks.  Spark SQL has no
    Unicode decomposition, so this is a vectorised pandas function; apply it to
    distinct spellings, not to every row.  It is self-contained so executors
    need nothing but pandas.  It counts as non-deterministic, or Spark would
    move filters on names below the step that makes spellings distinct, and
    fold the city of every row there.
    """

    @F.pandas_udf("string")
    def fold_names(names: pd.Series) -> pd.Series:
        import unicodedata

        def fold(name):
            if name is None:
                return None
            lowered = " ".join(name.split()).lower()
            return "".join(ch for ch in unicodedata.normalize("NFD", lowered) if not unicodedata.combining(ch))

        return names.map(fold)

    return fold_names.asNondeterministic()(_col(c))
