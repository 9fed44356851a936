"""Check Bloom cascade exactness and compare URL verdicts with a brute-force reference. All hosts are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import col, expr

from starloom.llm.bloom_cascade import BloomCascade
from starloom.llm.queries import URL_RULES, url_verdicts
from starloom.llm.url_filter import filter_urls, find_suspicious_hosts
from tests.llm.support import make_corpus, collect_sorted, read_sample_column
from tests.support import assert_rows_equal, sample_dir


def reference_url_verdict(url, rules, blocklist):
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (len(domain + path_prefix), verdict, domain + path_prefix)
        for verdict, domain, path_prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    is_blocklisted = any(f".{host}".endswith(f".{domain}") for domain in blocklist)
    _, verdict, rule = max(
        matching_rules, default=(0, "block" if is_blocklisted else "allow", None)
    )
    return {"host": host, "path": path, "rule": rule, "verdict": verdict}


def test_bloom_cascade_is_exact_on_its_universe_unlike_single_filter(spark):
    universe = spark.range(50_000).select(col("id").cast("string").alias("key"))
    cascade = BloomCascade.of(universe.where("key % 25 = 0"), universe)
    assert universe.where(cascade.levels[0].may_hold(col("key"))).count() > 2000
    assert universe.where(cascade.holds(col("key")) != expr("key % 25 = 0")).isEmpty()
    assert (
        len(cascade.levels) > 2
        and sum(len(level.words) for level in cascade.levels) < 500
    )


@pytest.mark.parametrize("cascade_entries", [15, 1000])
def test_longest_matching_rule_applies_with_one_or_more_cascades(
    spark, cascade_entries
):
    rng = random.Random(4)

    def generate_host():
        return ".".join(rng.choices(["a", "ba", "net", "org"], k=rng.randint(1, 3)))

    paths = ["", "/", "/en", "/en/", "/en/x", "/EN/", "/é/"]
    rules = [
        (verdict, generate_host(), rng.choice(paths))
        for verdict in ["allow", "block"] * 10
    ]
    rules += [("allow", "tie.com", "/a"), ("block", "tie.com", "/a")]
    edge_cases = [
        None,
        "",
        "a.net/en/",
        "://",
        "x://A.NET",
        "x://a.net?/en/",
        "x://a.net#/",
        "x://É.net/",
    ]
    edge_cases += ["x://a.net:80/", "x://u@a.net/\n", "x?y://org/z://net/"]
    edge_cases += ["x://tie.com/a", "x://w.bad.com"]
    urls = [
        *edge_cases,
        *(f"http://{generate_host()}{rng.choice(paths)}?q=/" for _ in range(300)),
    ]
    invalid_rules = [(None, "org", "/"), ("block", None, "/"), ("block", "", "")]
    rules_df = spark.createDataFrame(
        rules + invalid_rules, "verdict string, host string, path string"
    )
    blocklist_df = spark.createDataFrame(
        [("BAD.com",), ("ba",), (None,)], "host string"
    )
    pages = make_corpus(spark, urls).withColumnRenamed("text", "url")
    for row in collect_sorted(
        filter_urls(pages, rules_df, blocklist_df, cascade_entries)
    ):
        assert (
            reference_url_verdict(row["url"], rules, ["bad.com", "ba"]).items()
            <= row.items()
        )


def test_suspicious_hosts_match_whole_words_only(spark):
    urls = ["x://Best-Casino7.test/", "x://alphabet.test/casino", None]
    pages = make_corpus(spark, urls).toDF("id", "url")
    assert_rows_equal(find_suspicious_hosts(pages), [("best-casino7.test",)])


def test_sample_verdicts_match_reference_without_join_shuffle_or_python_udf(
    spark, capsys
):
    verdicts = url_verdicts(spark, sample_dir("sf0.01"))
    verdicts.explain()
    assert not re.search(
        "Join|Exchange|Python|Arrow|from_json", capsys.readouterr().out
    )
    pages = spark.read.parquet(f"{sample_dir('sf0.01')}/pages.parquet")
    blocklist = [row.host for row in find_suspicious_hosts(pages).collect()]
    rules = [tuple(rule.values()) for rule in URL_RULES]
    urls = read_sample_column("pages", "url", "sf0.01")
    for row, url in zip(collect_sorted(verdicts, "page_id"), urls, strict=True):
        assert reference_url_verdict(url, rules, blocklist).items() <= row.items()
