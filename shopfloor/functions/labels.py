"""Display labels built the way the sales reports name people, stores and products.

A missing part reads as empty text, so an unknown product still gets the label
``" ()"`` and namesakes merge under one label.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def concat_text(*parts: Column) -> Column:
    """Concatenate, reading NULL parts as empty text (Spark's ``concat`` would return NULL)."""
    return F.concat(*[F.coalesce(p.cast("string"), F.lit("")) for p in parts])


def person_label(first: str = "first_name", last: str = "last_name") -> Column:
    """``first last``, e.g. the manager who took an order."""
    return concat_text(F.col(first), F.lit(" "), F.col(last))


def qualified_label(name: str, qualifier: str) -> Column:
    """``name (qualifier)``: a store with its state, a product with its brand."""
    return concat_text(F.col(name), F.lit(" ("), F.col(qualifier), F.lit(")"))
