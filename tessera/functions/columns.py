"""Reusable column expressions. All of them are built-in Spark expressions, so they stay inside
whole-stage code generation and need no Python at run time."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Weekday names used by the fare features, Sunday first (Spark's ``dayofweek`` gives Sunday = 1).
WEEKDAY_NAMES = ["Sun", "Mon", "Tues", "Wed", "Thurs", "Fri", "Sat"]


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_divide(a, b) -> Column:
    """Division that gives NULL for a zero or NULL divisor instead of failing."""
    return F.try_divide(col_(a), col_(b))


def weekday_name(ts) -> Column:
    """Short weekday name of a timestamp, from ``WEEKDAY_NAMES``."""
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), F.dayofweek(col_(ts)))


def hash_bucket(key, buckets: int = 1000) -> Column:
    """Stable bucket in ``[0, buckets)`` from the text of ``key``.

    The bucket is the first 15 hex digits of the MD5 of the key's text, read as an integer, modulo
    ``buckets``. It depends only on the value, never on partitioning, order or run, and the same
    expression is available in other SQL engines, so splits can be checked independently.
    """
    text = col_(key).cast("string")
    num = F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")
    return F.pmod(num, F.lit(buckets)).cast("int")


def seeded_fraction(key, seed: int) -> Column:
    """A value in ``[0, 1)`` from a hash of ``seed`` and ``key``: a partitioning-independent random draw."""
    text = F.concat(F.lit(f"{seed}:"), col_(key).cast("string"))
    num = F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("double")
    return num / F.lit(float(16 ** 13))


def grade_auc(auc) -> Column:
    """Quality grade of a ROC AUC value; every bound is strict."""
    a = col_(auc)
    return (F.when(a > 0.9, "good").when(a > 0.8, "fair").when(a > 0.7, "decent")
            .when(a > 0.6, "not great").otherwise("poor"))


def usd_whole(amount) -> Column:
    """Whole-dollar display: ``$1,235`` / ``-$1,235``; halves round away from zero."""
    rounded = F.round(col_(amount), 0)
    body = F.format_number(F.abs(rounded), 0)
    return F.when(rounded < 0, F.concat(F.lit("-$"), body)).otherwise(F.concat(F.lit("$"), body))


_LATENCY = r"^\s*([0-9]+(?:\.[0-9]+)?|\.[0-9]+)\s*(ms|s)\s*$"


def latency_ms(text) -> Column:
    """Milliseconds from a latency text such as ``0.213456s``, ``213ms`` or ``0.213 s``; NULL otherwise."""
    t = col_(text)
    num = F.regexp_extract(t, _LATENCY, 1)
    unit = F.regexp_extract(t, _LATENCY, 2)
    value = F.when(num != "", num.cast("double"))
    return F.when(unit == "ms", value).when(unit == "s", value * 1000.0)


_PLACEHOLDER = re.compile(r"\{([A-Za-z_][A-Za-z_0-9]*)\}")


def fill_template(template: str, values: dict[str, Column] | None = None) -> Column:
    """Fill ``{name}`` placeholders of a literal template with column values.

    The template is split once, on the driver, into literal pieces; the result is a single ``concat`` of
    literals and columns, so braces inside column values are never interpreted. NULL values become ''.
    A placeholder without a value in ``values`` is read from the column of the same name.
    """
    values = values or {}
    parts: list[Column] = []
    pos = 0
    for m in _PLACEHOLDER.finditer(template):
        if m.start() > pos:
            parts.append(F.lit(template[pos:m.start()]))
        name = m.group(1)
        parts.append(F.coalesce(col_(values.get(name, name)).cast("string"), F.lit("")))
        pos = m.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    return F.concat(*parts) if parts else F.lit("")


def first_element(arr) -> Column:
    """First element of an array, NULL when the array is NULL or empty."""
    return F.try_element_at(col_(arr), F.lit(1))
