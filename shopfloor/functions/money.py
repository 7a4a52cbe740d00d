"""Exact money arithmetic as column expressions.

Amounts are summed as decimals and rounded half away from zero, the way a
ledger rounds, never through doubles: a double ratio such as 57/200 lands on
either side of an exact tie depending on the engine.  Ratios are therefore
computed with integral division on absolute values and the sign restored.
All of it stays inside Spark's generated code; nothing runs in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE = "decimal(38,0)"


def line_amount(price: str = "list_price", quantity: str = "quantity",
                discount: str = "discount") -> Column:
    """Net line amount ``price * quantity * (1 - discount)``, exact; NULL if a factor is NULL."""
    return F.col(price) * F.col(quantity) * (F.lit(1) - F.col(discount))


def round_whole(amount: Column) -> Column:
    """Round a decimal amount half away from zero to a whole unit, as bigint."""
    return F.round(amount, 0).cast("bigint")


def _sign(c: Column) -> Column:
    return F.when(c < 0, F.lit(-1)).otherwise(F.lit(1))


def div_half_away(num: Column, den: Column, places: int = 0) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals.

    Integral arithmetic on decimal(38,0) operands, ``(2*10^p*|n| + |d|) div (2*|d|)``,
    then sign and scale restored.  NULL when either side is NULL or ``den`` is zero.
    With ``places == 0`` the result is a bigint, otherwise a double.
    """
    n = num.cast(WHOLE)
    d = den.cast(WHOLE)
    scale = 10 ** places
    top = (F.lit(2 * scale).cast(WHOLE) * F.abs(n) + F.abs(d)).cast(WHOLE)
    bottom = (F.lit(2).cast(WHOLE) * F.abs(d)).cast(WHOLE)
    quotient = F.call_function("div", top, bottom) * _sign(n) * _sign(d)
    result = quotient if places == 0 else quotient.cast("double") / F.lit(float(scale))
    return F.when(n.isNotNull() & d.isNotNull() & (d != 0), result)


def ratio2(num: Column, den: Column) -> Column:
    """A plain fraction rounded half away from zero to two places (not a percentage)."""
    return div_half_away(num, den, 2)
