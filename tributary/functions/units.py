"""Unit conversion for drive capacities given as decimal byte strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def capacity_bytes(text: Column) -> Column:
    """Bytes as a 64-bit integer when ``text`` is an optional minus sign and digits, else null."""
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("long"))


def capacity_gigabytes(bytes_: Column) -> Column:
    """Whole decimal gigabytes, rounded down (so -1 byte gives -1)."""
    below_zero = (bytes_ < 0) & (bytes_ % F.lit(10 ** 9) != 0)
    return F.call_function("div", bytes_, F.lit(10 ** 9)) - F.when(below_zero, 1).otherwise(0)
