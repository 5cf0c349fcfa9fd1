"""Row-level column expressions: cleaning, labels, segments and signals.

All are compositions of Spark built-ins, so they stay inside whole-stage
codegen and need no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlens.schema import COLLAPSE_TO_NO, Signal

NBSP = "\u00a0"
WHITE_SPACE = " \t\n\r\x0b\x0c"
# A plain decimal number: optional minus, digits, optional fraction.
PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _cleaned(clean: Column, kept: Column, c: Column, clean_up: Callable[[Column], Column]) -> Column:
    """``kept`` where ``clean`` holds, which is cheap to see and true of most values, else ``clean_up`` of the value.

    The costly part is a lambda, since Spark compiles that apart from the code of the row: with the full cleaning of
    twenty columns in it, that code would be too long for the JVM to compile.
    """
    return F.when(clean, kept).otherwise(F.get(F.transform(F.array(c), clean_up), F.lit(0)))


def _trim(c: Column) -> Column:
    return F.trim(F.replace(c, F.lit(NBSP), F.lit(" ")), F.lit(WHITE_SPACE))


def trimmed_text(c) -> Column:
    """No-break spaces read as spaces, then surrounding white space removed."""
    c = _col(c)
    return _cleaned(c.isNull() | ~c.rlike(f"[{WHITE_SPACE}{NBSP}]"), c, c, _trim)


def canonical_text(c, domain: Sequence[str], collapse: bool = True) -> Column:
    """Trim and map a value case-insensitively onto its domain spelling.

    One lookup in a literal map (lower-case text -> spelling) per value that isn't spelled right already.
    Values outside the domain keep their trimmed text. With ``collapse``,
    the "No internet service" / "No phone service" placeholders become "No".
    """
    c = _col(c)
    pairs, settled = [], []
    for value in domain:
        target = "No" if (collapse and value in COLLAPSE_TO_NO) else value
        pairs += [F.lit(value.lower()), F.lit(target)]
        settled += [value] if target == value else []
    if not pairs:
        return trimmed_text(c)
    spelling = F.create_map(*pairs)
    return _cleaned(c.isNull() | c.isin(settled), c, c, lambda v: F.coalesce(F.try_element_at(spelling, F.lower(_trim(v))), _trim(v)))


def parse_charges(c) -> Column:
    """Charges text to double: a plain decimal number, else 0 (blank, null, NaN, '1,234.5', 'n/a')."""
    def number(v: Column) -> Column:
        return F.when(_trim(v).rlike(PLAIN_NUMBER), _trim(v).cast("double")).otherwise(F.lit(0.0))

    c = _col(c)
    return _cleaned(c.rlike(PLAIN_NUMBER), c.cast("double"), c, number)


def churn_label(c="Churn") -> Column:
    """1 if the churn value is 'Yes', else 0 (missing included)."""
    return F.coalesce((_col(c) == F.lit("Yes")).cast("int"), F.lit(0))


def segment_of(tenure, boundaries: Sequence[float]) -> Column:
    """Lifecycle segment = number of boundaries strictly below tenure.

    Bins are right-closed: (-inf, b1], (b1, b2], ..., the last one open.
    A null tenure gives a null segment; no boundaries put everyone in 0.
    """
    t = _col(tenure)
    total = F.lit(0)
    for b in sorted(boundaries):
        total = total + (t > F.lit(float(b))).cast("int")
    return F.when(t.isNull(), F.lit(None).cast("int")).otherwise(total.cast("int"))


def segment_name(segment) -> Column:
    """'Segment 1' for segment 0, and so on."""
    return F.concat(F.lit("Segment "), (_col(segment) + 1).cast("string"))


def signal_flags(signals: Sequence[Signal]) -> list[Column]:
    """One 0/1 column per signal, in priority order; null never holds."""
    return [F.coalesce((F.col(s.attribute).cast("string") == F.lit(s.value)).cast("int"), F.lit(0))
            for s in signals]


def risk_count(signals: Sequence[Signal]) -> Column:
    """Number of signals held."""
    total = F.lit(0)
    for flag in signal_flags(signals):
        total = total + flag
    return total.cast("int")


def uniform_hash(seed: int, tag: str, key) -> Column:
    """Deterministic uniform draw in [0, 1) from md5('seed:tag:key').

    The first eight hex digits as an integer over 2^32. It does not depend
    on partitioning, so results are stable across runs and cluster sizes.
    """
    h = F.substring(F.md5(F.concat(F.lit(f"{seed}:{tag}:"), _col(key).cast("string"))), 1, 8)
    return F.conv(h, 16, 10).cast("double") / F.lit(4294967296.0)
