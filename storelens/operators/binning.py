"""Banding numeric columns into labelled ranges.

Two flavours exist. ``half_open_band`` reproduces the catalog's historical
bands: a value goes to the first range whose *end* it is below, so the ends
act as split points and a value equal to an end lands in the next band;
indexes without a label print as ``"<index>.0"``. ``closed_band`` is the
label-true variant: ``start <= value <= end``, NULL outside every range.

Both compile to one flat ``CASE`` expression of string branches, so they stay
inside whole-stage codegen and never mix types under ANSI mode.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class BandSpec:
    """Ranges ``(start, end)`` in ascending order and their labels."""

    column: str
    ranges: tuple[tuple[float, float], ...]
    labels: tuple[str, ...]

    @property
    def band_column(self) -> str:
        return f"{self.column}_bin"


def band_index(c: Column, spec: BandSpec) -> Column:
    """Index of the half-open band ``[end_(i-1), end_i)`` holding the value.

    The splits are -inf, each range's end, +inf (range starts are ignored), so
    n ranges give n + 1 bands; NULL and NaN give NULL.
    """
    expr = F.when(c.isNull() | F.isnan(c), F.lit(None).cast("int"))
    for i, (_, end) in enumerate(spec.ranges):
        expr = expr.when(c < F.lit(end), F.lit(i))
    return expr.otherwise(F.lit(len(spec.ranges)))


def half_open_band(c: Column, spec: BandSpec) -> Column:
    """Label of the first range whose end the value is below.

    n ranges give n + 1 bands; a band beyond the labels reads ``"<i>.0"``.
    NULL and NaN give NULL.
    """
    labels = list(spec.labels) + [f"{i}.0" for i in range(len(spec.labels), len(spec.ranges) + 1)]
    expr = F.when(c.isNull() | F.isnan(c), F.lit(None).cast("string"))
    for (_, end), label in zip(spec.ranges, labels):
        expr = expr.when(c < F.lit(end), F.lit(label))
    return expr.otherwise(F.lit(labels[len(spec.ranges)]))


def closed_band(c: Column, spec: BandSpec) -> Column:
    """Label of the first range with ``start <= value <= end``, else NULL."""
    expr = None
    for (start, end), label in zip(spec.ranges, spec.labels):
        cond = (c >= F.lit(start)) & (c <= F.lit(end))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


# The catalog's band definitions: range ends act as split points, and the
# install and rating bands have one label fewer than they have ranges.
IAP_PRICE_BANDS = BandSpec(
    "inAppProductPrice",
    ((0, 1), (2, 10), (11, 50), (51, 200), (201, 1000)),
    ("0-1", "2-10", "11-50", "51-200", "201-1000"),
)
INSTALL_BANDS = BandSpec(
    "minInstalls",
    ((0, 10000), (10001, 100000), (100001, 1000000), (1000001, 10000000), (10000001, 1000000000)),
    ("0-10000", "10001-100000", "100001-1000000", "1000001-10000000"),
)
RATING_BANDS = BandSpec(
    "ratings",
    ((0, 100), (101, 10000), (10001, 100000), (100001, 10000000)),
    ("0-100", "101-10000", "10001-100000", "100001-10000000"),
)
YEAR_BANDS = BandSpec(
    "year",
    ((1900, 1999), (2000, 2005), (2006, 2010), (2011, 2015), (2016, 2020), (2021, 2025)),
    ("1900-1999", "2000-2005", "2006-2010", "2011-2015", "2016-2020", "2021-2025"),
)
CATALOG_BANDS = (IAP_PRICE_BANDS, INSTALL_BANDS, RATING_BANDS, YEAR_BANDS)

# Label-true closed ranges: only the ranges that carry a label.
CLOSED_BANDS = tuple(
    BandSpec(s.column, s.ranges[: len(s.labels)], s.labels) for s in CATALOG_BANDS
)


def add_half_open_bands(df: DataFrame, specs=CATALOG_BANDS) -> DataFrame:
    """Append one ``<column>_bin`` string column per spec."""
    return df.withColumns({s.band_column: half_open_band(F.col(s.column), s) for s in specs})


def add_closed_bands(df: DataFrame, specs=CLOSED_BANDS, suffix: str = "_closed_bin") -> DataFrame:
    """Append one ``<column><suffix>`` label-true band per spec."""
    return df.withColumns({f"{s.column}{suffix}": closed_band(F.col(s.column), s) for s in specs})
