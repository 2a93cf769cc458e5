"""Tests for URL allow and block rules. All URLs are synthetic."""

import random

import pyarrow as pa
import pytest

from metricframe.llm.jobs import url_verdicts
from metricframe.llm.jobs_sql import URL_VERDICTS
from metricframe.llm.url_rules import apply_url_rules, build_rule_table
from tests.compare import assert_same_rows, run_sql

pytestmark = pytest.mark.usefixtures("no_python")

CASES = {
    "https://WWW.Example.NET/en/a?q=/de/#x": (
        "www.example.net",
        "/en/a",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "http://net/": ("net", "/", "net/", "block"),
    "http://a.net": ("a.net", "", None, "allow"),
    "http://a.net?x=/": ("a.net", "", None, "allow"),
    "http://a.network/": ("a.network", "/", None, "allow"),
    "http://a.net:80/": ("a.net:80", "/", None, "allow"),
    "http://a.net./": ("a.net.", "/", None, "allow"),
    "http://É..example.com/de/\n😀": (
        "É..example.com",
        "/de/\n😀",
        "example.com/de/",
        "block",
    ),
    "://x.org/fr/http://a.net/": ("x.org", "/fr/http://a.net/", "org/fr/", "allow"),
    f"http://{'a.' * 20_000}net/": (f"{'a.' * 20_000}net", "/", "net/", "block"),
    "example.net/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_verdicts_match_hand_computed_cases(spark, corpus_dir):
    input_dir = corpus_dir(pages=list(enumerate(CASES)))
    verdicts_df = url_verdicts(spark, input_dir)
    assert [row[1:] for row in sorted(verdicts_df.collect())] == list(CASES.values())
    assert_same_rows(verdicts_df.toArrow(), run_sql(input_dir, URL_VERDICTS))


def test_deeply_nested_rules_and_skewed_host_match_brute_force(spark, table):
    rng = random.Random(5)

    def random_host_and_path(max_labels, max_path_chars):
        labels = rng.choices(["a", "ab", "b"], k=rng.randint(1, max_labels))
        return ".".join(labels), "/" + "".join(
            rng.choices("xy/", k=rng.randint(0, max_path_chars))
        )

    rules = [
        (*random_host_and_path(4, 3), rng.choice(["allow", "block"]))
        for _ in range(250)
    ]
    urls = [random_host_and_path(5, 5) for _ in range(1000)] + [("b.a.ab", "/xy")] * 500

    def expected_verdict(host, path):
        host_rules = [rule for rule in rules if f".{host}".endswith(f".{rule[0]}")]
        matches = [
            (len(h + p), len(h), v, h + p)
            for h, p, v in host_rules
            if path.startswith(p)
        ]
        _, _, verdict, rule = max(matches, default=(0, 0, "review", None))
        return host, path, rule, verdict

    pages = [(n, f"http://{host}{path}") for n, (host, path) in enumerate(urls)]
    rules_df = build_rule_table(spark, [(v, h + p) for h, p, v in rules])
    verdicts_df = apply_url_rules(
        table("pages", pages + pages[:50]), rules_df, "review"
    )
    assert [row[1:] for row in sorted(verdicts_df.collect())] == [
        expected_verdict(*url) for url in urls
    ]


def test_handles_nulls_in_rules_and_page_ids(spark, table):
    rules = pa.table(
        {
            "host": [None, "A.b", "b"],
            "path": ["/ads", None, "/"],
            "verdict": ["block", "block", None],
        }
    )
    pages = [(None, "x://c/ads/1"), (2, "x://a.b"), (3, "x://b/")]
    verdicts_df = apply_url_rules(table("pages", pages), spark.createDataFrame(rules))
    assert {row.page_id: row.rule for row in verdicts_df.collect()} == {
        None: "/ads",
        2: "a.b",
        3: None,
    }


def test_handles_empty_rules_or_pages(spark, table, corpus_dir):
    verdicts_df = apply_url_rules(
        table("pages", [(1, "x://a/")]), build_rule_table(spark, [])
    )
    assert verdicts_df.collect() == [(1, "a", "/", None, "allow")]
    assert url_verdicts(spark, corpus_dir()).count() == 0


def test_job_matches_sql(spark, sample_dir):
    assert_same_rows(
        url_verdicts(spark, sample_dir).toArrow(), run_sql(sample_dir, URL_VERDICTS)
    )
