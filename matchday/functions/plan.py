"""Plan-shaping helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compute_once(df: DataFrame) -> DataFrame:
    """Evaluate the columns of ``df`` once per row, before any filter placed after it.

    Catalyst pushes a filter below a projection by substituting the projected
    expressions into the filter. When the projection parses JSON, every
    reference in the filter repeats the parse (an explode adds an inferred
    ``size(...) > 0`` filter of its own). Passing the rows through a
    one-element ``inline_outer`` generator keeps later filters above it, so
    each body or document is parsed exactly once. Rows and values are
    unchanged.
    """
    return df.select(F.inline_outer(F.array(F.struct(*df.columns))))
