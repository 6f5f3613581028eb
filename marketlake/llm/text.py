"""Text normalisation shared by the operators."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.arrow_udf(StringType())
def lower_ascii(texts: pa.Array) -> pa.Array:
    """Lower-case A-Z and nothing else (Spark's ``lower`` also changes other letters)."""
    return pc.ascii_lower(texts)
