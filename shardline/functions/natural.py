"""Natural ordering of names: digit runs compare by value.

``A2`` sorts before ``A10``. Non-digit runs compare by code point, digit runs
by numeric value (any length, leading zeros ignored); names equal under that
rule fall back to the whole name by code point. A name starting with a digit
has an empty leading text run, so it sorts before names starting with text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def natural_key(name: Column) -> Column:
    """Sort key ``array<struct<text, digits_len, digits>>`` for ``name``.

    Each element holds a text run and the digit run that follows it. Digit runs
    compare by length once leading zeros are stripped, then lexically, which is
    numeric order for any width. A missing digit run is null and sorts first.
    """
    runs = F.filter(F.regexp_extract_all(name, F.lit(r"(\D*)(\d*)"), 0), lambda r: r != "")

    def element(run: Column) -> Column:
        digits = F.regexp_extract(run, r"(\d*)$", 1)
        value = F.regexp_replace(digits, r"^0+(?=\d)", "")
        has_digits = digits != ""
        return F.struct(
            F.regexp_extract(run, r"^(\D*)", 1).alias("text"),
            F.when(has_digits, F.length(value)).alias("digits_len"),
            F.when(has_digits, value).alias("digits"),
        )

    return F.transform(runs, element)


def natural_order(name: Column) -> list[Column]:
    """Ordering expressions: natural key, then the raw name."""
    return [natural_key(name).asc(), name.asc()]


def natural_sort(df, col: str):
    """``df`` ordered naturally by ``col`` (``A2`` before ``A10``), ties by the raw name."""
    return df.orderBy(*natural_order(F.col(col)))
