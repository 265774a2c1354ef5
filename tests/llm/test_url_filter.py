"""Tests for URL filtering, compared with brute-force matching of every rule against every URL."""

import random
from collections import Counter

from tallyhouse.llm import queries, statements
from tallyhouse.llm.url_filter import apply_url_rules
from tests.llm.support import create_df, query_duckdb_rows, with_conflicting_columns

PAGE_COLUMNS = "page_id long, url string"
RULE_COLUMNS = "verdict string, host string, path string"


def collect_url_verdicts(spark, pages, rules, **options):
    pages = with_conflicting_columns(create_df(spark, PAGE_COLUMNS, pages))
    return Counter(
        apply_url_rules(
            pages, create_df(spark, RULE_COLUMNS, rules), **options
        ).collect()
    )


def test_nested_rules_match_brute_force_across_blocks(spark, like_a_cluster):
    rng = random.Random(1)

    def generate_host_and_path():
        labels = rng.choices(["a", "b", "ab", "a-b", "é"], k=rng.randint(1, 3))
        return ".".join(labels), "".join(
            rng.choices(["/", "/x", "/xy", "/😀"], k=rng.randint(0, 3))
        )

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(120)
    ]
    url_parts = [generate_host_and_path() for _ in range(400)] + [("b.a", "/x/")] * 200
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            (
                len(rule_host + path_prefix),
                len(rule_host),
                rule_host + path_prefix,
                verdict,
            )
            for verdict, rule_host, path_prefix in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
        ]
        expected.append(
            (
                page_id,
                host,
                path,
                *max(matching_rules, default=(0, 0, None, "allow"))[2:],
            )
        )
    pages = [
        (page_id, f"https://{host}{path}?q=/x")
        for page_id, (host, path) in enumerate(url_parts)
    ]
    assert collect_url_verdicts(spark, pages, rules) == Counter(expected)


def test_handles_edge_case_urls(spark):
    cases = [
        (None, "", "", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("http://example.com", "example.com", "", None, "allow"),
        (
            "HTTP://WWW.Example.COM/en/#top",
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://É.net/FR/", "É.net", "/FR/", None, "allow"),
        ("a://b.org?u=http://x.net/fr/", "b.org", "", None, "allow"),
        ("http://x.net:80/fr/", "x.net:80", "/fr/", None, "allow"),
        (
            f"http://{'a.' * 50_000}net/es/\n",
            f"{'a.' * 50_000}net",
            "/es/\n",
            "net/es/",
            "block",
        ),
    ]
    rules = [*queries.URL_RULES, (None, "org", "")]
    assert collect_url_verdicts(
        spark, [(None, case[0]) for case in cases] * 2, rules
    ) == Counter([(None, *case[1:]) for case in cases] * 2)


def test_host_normalization_and_wildcard_host_rules(spark):
    pages = [(1, "http://me:pw@X.net.:80/fr/"), (2, "http://a.org/private/1")]
    results = collect_url_verdicts(
        spark,
        pages,
        [("block", "NET", None), ("block", None, "/private/")],
        bare_hosts=True,
    )
    assert results == Counter(
        [
            (1, "x.net", "/fr/", "net", "block"),
            (2, "a.org", "/private/1", "/private/", "block"),
        ]
    )


def test_handles_empty_inputs(spark):
    assert not collect_url_verdicts(spark, [], queries.URL_RULES)
    assert collect_url_verdicts(
        spark, [(1, "http://a/")], [], default="block"
    ) == Counter([(1, "a", "/", None, "block")])


def test_query_matches_reference_sql(spark, sample_dir):
    expected = query_duckdb_rows(sample_dir, "pages", statements.URL_VERDICTS)
    assert sorted(queries.url_verdicts(spark, sample_dir).collect()) == expected
