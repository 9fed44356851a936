"""Dictionary encoding of long, repeated values to reduce row size in shuffles and sorts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from starloom.operators.ordering import add_global_row_number
from starloom.operators.skew import fits_broadcast
from starloom.sources.tables import materialize


def build_ordinal_encoding(df: DataFrame, code_col: str) -> DataFrame | None:
    """Map each distinct row without nulls to an order-preserving integer in `code_col`.

    The result has a broadcast hint, so encoding and decoding need no shuffle. Returns None if the
    mapping is too large to broadcast, as encoding would then cost more than it saves.
    """
    distinct_df = materialize(df.distinct())
    if not fits_broadcast(distinct_df):
        return None
    return broadcast(
        add_global_row_number(distinct_df.dropna(), distinct_df.columns, code_col)
    )
