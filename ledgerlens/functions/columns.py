"""Column helpers shared by the jobs. All of them build JVM-side expressions."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def as_date(value) -> _dt.date:
    """Accept a ``date`` or ISO text and return a ``date``."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def money(col: Column | str) -> Column:
    """Money as an exact two-place decimal; the tables store binary doubles."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(MONEY)


def iso_date(col: Column | str) -> Column:
    """Parse ISO ``YYYY-MM-DD`` text; anything else (or NULL) becomes NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_date(c, "yyyy-MM-dd")


def iso_text_between(col: Column | str, lo: _dt.date, hi: _dt.date) -> Column:
    """Cheap pre-filter on ISO date text that the Parquet reader can push down.

    ISO dates sort as text, so every readable date in [lo, hi] passes; the exact
    test on the parsed date is applied afterwards.
    """
    c = F.col(col) if isinstance(col, str) else col
    return (c >= F.lit(lo.isoformat())) & (c <= F.lit(hi.isoformat()))


def contains_any(text: Column, keywords: Iterable[str]) -> Column:
    """Case-insensitive literal substring test against several keywords.

    ``text`` must already be lower-cased. NULL text matches nothing (FALSE).
    """
    cond = F.lit(False)
    for kw in keywords:
        cond = cond | F.coalesce(text.contains(F.lit(kw.lower())), F.lit(False))
    return cond


def array_contains_substring(arr: Column, needle: str) -> Column:
    """TRUE when some element of a string array contains ``needle``."""
    return F.coalesce(F.exists(arr, lambda h: F.coalesce(h.contains(F.lit(needle)), F.lit(False))),
                      F.lit(False))


def sum_or_zero(expr: Column, dtype: str = MONEY) -> Column:
    """SUM that yields 0 instead of NULL over no rows, cast to ``dtype``."""
    return F.coalesce(F.sum(expr), F.lit(0)).cast(dtype)


def ordered_labels(*pairs: tuple[Column, str]) -> Column:
    """``array_compact`` of labels whose condition holds, in the given order."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(label)) for cond, label in pairs]))
