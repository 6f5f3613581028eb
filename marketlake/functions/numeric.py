"""Numeric expressions: exact money, whole units, measure truncation, exact rounded means."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def money_cents(c: str | Column, sql_type: str = "decimal(10,2)") -> Column:
    """Double to decimal(10,2), half away from zero; NULL when it does not fit.

    The double is read in its shortest round-trip decimal form before rounding.
    """
    if isinstance(c, str):
        return F.expr(f"CASE WHEN NOT isnan({_q(c)}) THEN try_cast({_q(c)} AS {sql_type}) END")
    return F.when(~F.isnan(c), c.try_cast(sql_type))


def whole_units(c: str | Column, sql_type: str = "smallint") -> Column:
    """Round half away from zero to a whole number and fit it into ``sql_type``.

    NULL stays NULL; a value outside the type's range (or NaN) becomes NULL, which
    a validity check turns into a quarantine.
    """
    if isinstance(c, str):
        return F.expr(f"CASE WHEN NOT isnan({_q(c)}) THEN try_cast(round({_q(c)}, 0) AS {sql_type}) END")
    return F.when(~F.isnan(c), F.round(c, 0).try_cast(sql_type))


def measure_to_int(c: str | Column) -> Column:
    """NULL or NaN to 0; else truncate toward zero; outside int range gives NULL."""
    if isinstance(c, str):
        return F.expr(f"CASE WHEN {_q(c)} IS NULL OR isnan({_q(c)}) THEN 0 ELSE try_cast({_q(c)} AS int) END")
    return F.when(c.isNull() | F.isnan(c), F.lit(0)).otherwise(c.try_cast("int"))


def exact_mean_2dp(total: str | Column, n: str | Column) -> Column:
    """Exact ``total / n`` rounded once, half away from zero, to decimal(10,2).

    ``total`` and ``n`` are integers (any size up to 38 digits).  Computed in
    integer arithmetic: sign(t) * ((200*|t| + n) div (2*n)) hundredths.  NULL when
    ``n`` is 0 or NULL.
    """
    t = _col(total).cast("decimal(38,0)")
    n = _col(n).cast("decimal(38,0)")
    hundredths = F.signum(t).cast("decimal(38,0)") * F.call_function("div", F.abs(t) * 200 + n, n * 2).cast("decimal(38,0)")
    return F.when(n > 0, (hundredths * F.lit(Decimal("0.01"))).cast("decimal(10,2)"))


def decimal_text(name: str) -> Column:
    """A double column as text: the fewest digits that read back as the same value, one after the point at least.

    There is never an exponent ('40000.0', '0.00001'); NaN and infinities are 'nan', 'inf' and '-inf'.
    """
    v = _q(name)
    text = f"cast(abs({v}) AS string)"
    digits, exponent = f"replace(split_part({text}, 'E', 1), '.', '')", f"cast(split_part({text}, 'E', 2) AS int)"
    large = f"concat(rpad(substr({digits}, 1, {exponent} + 1), {exponent} + 1, '0'), '.', coalesce(nullif(substr({digits}, {exponent} + 2), ''), '0'))"
    small = f"concat('0.', repeat('0', -{exponent} - 1), regexp_replace({digits}, '0+$', ''))"
    return F.expr(
        f"CASE WHEN {v} IS NULL THEN NULL WHEN isnan({v}) THEN 'nan' "
        f"WHEN {v} = double('inf') THEN 'inf' WHEN {v} = double('-inf') THEN '-inf' WHEN {v} = 0 THEN '0.0' "
        f"ELSE concat(IF({v} < 0, '-', ''), CASE WHEN NOT contains({text}, 'E') THEN {text} "
        f"WHEN {exponent} >= 0 THEN {large} ELSE {small} END) END"
    )
