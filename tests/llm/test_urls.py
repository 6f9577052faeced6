"""Test URL filters against a brute-force check of every rule on every URL. The test URLs are synthetic."""

import random
import re

from pyspark.sql.functions import explode, lit

from quayside.llm import queries, urls
from tests.compare import assert_same_rows
from tests.llm.corpus import make_pages, get_executed_plan, sample


def reference_verdict(url: str | None, site_rules, pattern_rules) -> tuple:
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = []
    for verdict, rule in site_rules:
        domain, slash, path_prefix = rule.partition("/")
        if (host == domain or host.endswith(f".{domain}")) and path.startswith(
            slash + path_prefix
        ):
            matching_rules.append((True, len(rule), verdict, rule))
    for verdict, rule in pattern_rules:
        parts = (
            re.sub("[a-z0-9]+", r"(?<![a-z0-9])\g<0>(?![a-z0-9])", re.escape(part))
            for part in rule.split("*")
        )
        if re.search(
            ".*".join(parts), (url or "").encode().lower().decode(), re.DOTALL
        ):
            matching_rules.append((False, len(rule), verdict, rule))
    is_site_rule, _, verdict, rule = max(
        matching_rules, default=(False, 0, "allow", None)
    )
    return (
        host,
        path,
        rule if is_site_rule else None,
        verdict,
        None if is_site_rule else rule,
    )


def test_indexed_rule_matching_equals_brute_force(spark):
    rng = random.Random(2)
    hosts = [
        "",
        *"net a.NET planet example.net b.Example.net xexample.net a.net:80 É.org bets.com".split(),
    ]
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/x",
        "/english",
        "/fr/a.exe",
        "?/en/",
        "#x",
        "/alphabets",
        "/a\n/b",
        "/%%",
    ]
    page_urls = [
        f"{rng.choice(['http://', '://', ''])}{host}{path}"
        for host in hosts
        for path in paths
    ]
    page_urls += [
        None,
        "",
        "http://a.net/" + "cheap-" * 300,
        "http://a.org/" + "x" * 200_000,
        "x://a.net/?://b.org",
    ]
    rows = [(index % 50 or None, url, None) for index, url in enumerate(page_urls * 2)]
    site_rules = [
        *queries.SITE_RULES,
        ("block", "example.net/eng"),
        ("allow", "net/"),
        ("block", "planet"),
    ]
    pattern_rules = [
        *urls.DEFAULT_PATTERN_RULES,
        ("block", "%%"),
        ("allow", "bets.com/en"),
        ("block", "/a*/b"),
    ]
    result_df = urls.classify_urls(
        make_pages(spark, rows),
        urls.create_rule_table(spark, site_rules),
        urls.create_rule_table(spark, pattern_rules),
    )
    assert_same_rows(
        result_df.collect(),
        [
            (page_id, *reference_verdict(url, site_rules, pattern_rules))
            for page_id, url, _ in rows
        ],
    )


def test_rule_is_indexed_by_rarest_token(spark):
    rules_df = urls._compile_patterns(
        urls.create_rule_table(spark, [("block", "example.com/ad/")])
    )
    tokens_df = spark.range(1).select(
        explode(lit(["", "example", "com"] * 2 + ["ad"])).alias("token")
    )
    assert [
        row.token for row in urls._index_by_rarest_token(rules_df, tokens_df).collect()
    ] == ["ad"]


def test_handles_empty_input_and_invalid_rules(spark):
    empty_rules_df = urls.create_rule_table(spark, [])
    invalid_rules_df = urls.create_rule_table(
        spark, [("block", None), (None, "net"), ("block", "")]
    )
    assert urls.classify_urls(
        make_pages(spark, []), empty_rules_df, empty_rules_df
    ).isEmpty()
    assert (
        urls.classify_urls(
            make_pages(spark, [(1, "http://a.net/", None)]),
            empty_rules_df,
            invalid_rules_df,
        )
        .first()
        .verdict
        == "allow"
    )


def test_query_matches_reference_on_sample_pages(spark, sample_dir):
    result_df = queries.url_filters(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|NestedLoop|Cartesian", get_executed_plan(result_df)
    )
    rules = queries.SITE_RULES, urls.DEFAULT_PATTERN_RULES
    expected = [
        (page_id, *reference_verdict(url, *rules))
        for page_id, url in sample(sample_dir, "pages", "page_id", "url")
    ]
    assert_same_rows(result_df.collect(), expected)
