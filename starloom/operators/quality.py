"""Data quality checks for missing values, required fields and table constraints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count_if, expr, inline, lit, struct
from pyspark.sql.types import StructType

from starloom.functions.text import trimmed_or_null, untrimmed_or_null


def normalize_text(
    df: DataFrame, trimmed: Sequence[str] = (), untrimmed: Sequence[str] = ()
) -> DataFrame:
    """Replace missing-value placeholders with null, and trim the `trimmed` columns."""
    return df.withColumns(
        {column: trimmed_or_null(column) for column in trimmed}
        | {column: untrimmed_or_null(column) for column in untrimmed}
    )


def flag_issues(
    df: DataFrame,
    required: Sequence[str] | None = None,
    error_flags: Sequence[str] = (),
) -> DataFrame:
    """Add `is_issue`, true if a required column (default: all) is null or an error flag is set."""
    null_checks = [
        f"{column} IS NULL" for column in (df.columns if required is None else required)
    ]
    return df.withColumn("is_issue", expr(" OR ".join([*null_checks, *error_flags])))


def drop_flagged_rows(flagged_df: DataFrame) -> DataFrame:
    """Keep the rows where `is_issue` is false, and drop the flag column."""
    return flagged_df.where("NOT is_issue").drop("is_issue")


def clean_rows(
    df: DataFrame, required: Sequence[str], error_flags: Sequence[str] = ()
) -> DataFrame:
    """Return the rows that `flag_issues` would not flag.

    The required columns pass through a one-row generator to block predicate pushdown. Otherwise
    the filter would be pushed below the parsing expressions, and every value would be parsed twice.
    """
    other_cols = [column for column in df.columns if column not in required]
    parsed = df.selectExpr(*other_cols, f"inline(array(struct({', '.join(required)})))")
    checks = [f"{column} IS NOT NULL" for column in required] + [
        f"NOT {f}" for f in error_flags
    ]
    return parsed.where(" AND ".join(checks)).selectExpr(*df.columns)


def conform_to_schema(df: DataFrame, schema_ddl: str) -> DataFrame:
    """Select and cast the columns in `schema_ddl`, raising ValueError if any is missing."""
    schema = StructType.fromDDL(schema_ddl)
    missing = [name for name in schema.names if name not in df.columns]
    if missing:
        raise ValueError(f"the input lacks the declared columns {', '.join(missing)}")
    return df.selectExpr(
        *(
            f"CAST({field.name} AS {field.dataType.simpleString()}) {field.name}"
            for field in schema
        )
    )


def count_violations(
    df: DataFrame, conditions: Mapping[tuple[str, str], Column]
) -> DataFrame:
    """Count the rows matching each (`column_name`, `rule`) violation condition in a single pass."""
    counts = [
        struct(
            lit(column).alias("column_name"),
            lit(rule).alias("rule"),
            count_if(condition).alias("violations"),
        )
        for (column, rule), condition in conditions.items()
    ]
    return df.agg(array(*counts).alias("counts")).select(inline("counts"))


def count_uniqueness_violations(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Count duplicates beyond the first row per key, in the output schema of `count_violations`."""
    key_counts = df.groupBy(*key_cols).count()
    return key_counts.selectExpr(
        f"'{','.join(key_cols)}' AS column_name",
        "'unique' AS rule",
        "coalesce(sum(count - 1), 0) AS violations",
    )
