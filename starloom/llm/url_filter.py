"""Allow or block pages by URL, using a Bloom filter cascade for rule and blocklist lookups.

All logic runs as Spark SQL expressions, so the pages are neither joined nor shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_overlap,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    left,
    length,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    when,
)

from starloom.llm.bloom_cascade import BloomCascade
from starloom.llm.frames import (
    ascii_lower,
    partition_by_size,
    nested_literal,
    restore_columns,
    stash_columns,
)
from starloom.sources.tables import materialize

ALLOW, BLOCK = "allow", "block"

# Limits a cascade to about 2 MB of filters, even for a universe of a trillion keys.
CASCADE_ENTRIES = 400_000

# Hostname keywords that indicate gambling, adult content, pill sales, spam or advertising.
SUSPICIOUS_WORDS = """
    casino bet bets betting poker slots adult porn xxx escort pills viagra spam ads adserver
""".split()

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_hosts: DataFrame | None = None,
    cascade_entries: int = CASCADE_ENTRIES,
) -> DataFrame:
    """Add the `host` and `path` of each page's `url`, the matching `rule`, and the `verdict`.

    The host runs from the first `://` to the next `/`, `?` or `#` and is ASCII-lowercased. The path
    follows it up to `?` or `#`. Both are empty if the URL is null or has no `://`.

    `rules` has a `host`, a `path` that is empty or starts with `/`, and a `verdict` of 'allow' or
    'block'. A rule matches its host and all subdomains if its path is a prefix of the page's path.
    The longest match takes precedence, and ties resolve to 'block'. A page with no matching rule is
    blocked if its host or a parent domain is a `host` in `blocked_hosts`, and allowed otherwise.
    Entries missing a host or verdict are ignored, and a null path is treated as empty. Each page
    is evaluated independently, including duplicates.

    Lists larger than `cascade_entries` are split into several cascades, each of which needs its
    own pass over the pages.
    """
    rows = stash_columns(pages, "url").withColumns(
        {"host": _extract_host(), "path": _extract_url_part(2)}
    )
    entries = rules.select(lit(True).alias("is_rule"), "verdict", "host", "path")
    if blocked_hosts is not None:
        entries = entries.union(
            blocked_hosts.select(lit(False), lit(BLOCK), "host", lit(""))
        )
    entries = entries.where((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
    normalized_columns = {
        "host": ascii_lower(col("host")),
        "path": coalesce("path", lit("")),
    }
    entries = materialize(entries.withColumns(normalized_columns).distinct())

    cascade_id, cascade_count = partition_by_size(entries, lit(1), cascade_entries)
    first_batch, *remaining_batches = (
        entries.where(cascade_id == i) for i in range(cascade_count)
    )
    rows = rows.withColumn("best", _best_matching_entry(rows, first_batch))
    for batch in remaining_batches:
        rows = materialize(rows)
        rows = rows.withColumn(
            "best", greatest("best", _best_matching_entry(rows, batch))
        )
    best = col("best")
    rule = when(best.is_rule, best.rule)
    verdict = coalesce(best.verdict, lit(ALLOW))
    return restore_columns(rows, pages, "host", "path", rule=rule, verdict=verdict)


def find_suspicious_hosts(
    pages: DataFrame, words: Sequence[str] = SUSPICIOUS_WORDS
) -> DataFrame:
    """Return each distinct `host` containing one of `words` as a whole word, to seed a blocklist."""
    hosts = pages.select(_extract_host().alias("host"))
    return hosts.where(
        arrays_overlap(split("host", "[^a-z]+"), lit(list(words)))
    ).distinct()


def _best_matching_entry(rows: DataFrame, entries: DataFrame) -> Column:
    """Return the highest-precedence key among the entries that match each row.

    Each page gets one candidate key per distinct entry shape, by truncating its host and path to
    that shape's label count and path length. The candidate keys of all pages form the cascade's
    universe, so lookups are exact.
    """
    label_count = size(split("host", r"\.")).alias("labels")
    shapes = entries.select(
        "is_rule", "verdict", label_count, length("path").alias("characters")
    )
    distinct_shapes = [shape.asDict() for shape in sorted(shapes.distinct().collect())]

    def build_candidate_key(shape: Column) -> Column:
        host = call_function("substring_index", "host", lit("."), -shape.labels)
        return _key(shape.is_rule, shape.verdict, host, left("path", shape.characters))

    keys = transform(
        nested_literal(distinct_shapes, f"array<{shapes.schema.simpleString()}>"),
        build_candidate_key,
    )
    entry_keys = entries.select(_key(*map(col, entries.columns)).alias("key"))
    cascade = BloomCascade.of(entry_keys, rows.select(explode(keys).alias("key")))
    return array_max(F.filter(keys, cascade.holds))


def _key(is_rule: Column, verdict: Column, host: Column, path: Column) -> Column:
    """Build the lookup key, a struct ordered so that the larger key takes precedence."""
    rule = concat(host, path)
    fields = {
        "is_rule": is_rule,
        "size": length(rule),
        "verdict": verdict,
        "rule": rule,
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def _extract_host() -> Column:
    return ascii_lower(_extract_url_part(1))


def _extract_url_part(group: int) -> Column:
    return coalesce(regexp_extract("url", _HOST_AND_PATH_PATTERN, group), lit(""))
