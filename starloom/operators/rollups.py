"""Subtotals with exact distinct counts, without replicating the input for every grouping set."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    inline,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
)


def compute_subtotals(
    df: DataFrame,
    cell: Column,
    cell_to_groups: Callable[[Column], Column],
    distinct_counts: Mapping[str, str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Sum `sum_cols` and count distinct IDs for every group that a row's `cell` rolls up to.

    `cell` is a row's group at the finest grain, such as its month. `cell_to_groups` returns a
    cell's rollup groups as an array of structs, such as month, quarter and year. `distinct_counts`
    maps each output count column to its ID column.

    A cube replicates every row per subtotal and per distinct count before the shuffle. Here each
    ID is aggregated to its set of cells, which is bounded by the report size and is nearly always
    a single cell. IDs with identical sets are counted together, and only those counts are exploded.
    """
    id_keys = [
        struct(lit(count_name).alias("_count"), col(column).cast("string").alias("_id"))
        for count_name, column in distinct_counts.items()
    ]
    # Key the sums by the cell itself, so partial aggregation collapses them before the shuffle.
    sum_key = struct(lit("").alias("_count"), to_json(struct("_cell")).alias("_id"))
    sums = [F.sum(column).alias(column) for column in sum_cols]
    groups = array_distinct(flatten(transform("_cells", cell_to_groups)))
    return (
        df.withColumn("_cell", cell)
        .select("_cell", *sum_cols, inline(array(sum_key, *id_keys)))
        .withColumns(
            {column: expr(f"if(_count = '', {column}, NULL)") for column in sum_cols}
        )
        .groupBy("_count", "_id")
        .agg(sort_array(collect_set("_cell")).alias("_cells"), *sums)
        .groupBy("_count", "_cells")
        .agg(count("_id").alias("_ids"), *sums)
        .withColumn("_group", explode(groups))
        .groupBy("_group")
        .agg(
            *(
                expr(f"sum(if(_count = '{c}', _ids, 0)) AS {c}")
                for c in distinct_counts
            ),
            *sums,
        )
        .select("_group.*", *distinct_counts, *sum_cols)
    )
