"""Tests that the hash-prefix join gives the same verdicts as checking every rule against every URL."""

from random import Random

import pytest

from reviewlens.llm import jobs, jobs_sql, url_rules
from tests.llm.support import get_physical_plan, with_extra_columns
from tests.support.comparing import assert_matches_sql, assert_rows
from tests.support.tables import make_dataframe

RULES_SCHEMA = "host STRING, path STRING, verdict STRING"
RESULT_COLUMNS = ["url", "host", "path", "rule", "verdict"]


def pages(spark, urls):
    return make_dataframe(spark, "url STRING", [(url,) for url in urls])


def test_parses_edge_case_urls_and_assigns_verdicts(spark):
    subdomains = "a." * 50_000
    long_suffix = "x" * 10**6
    expected = [
        (None, "", "", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("http://example.org", "example.org", "", None, "allow"),
        ("http://example.org?x=/es/", "example.org", "", None, "allow"),
        (
            "a://WWW.Example.ORG/es/#b",
            "www.example.org",
            "/es/",
            "example.org/es/",
            "block",
        ),
        ("://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        (
            "://example.org/en/12?a",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        (
            "://example.org/en/12?a",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
        ("://É.com/de/\n://x.org/", "É.com", "/de/\n://x.org/", "com/de/", "block"),
        (
            f"://{subdomains}com/fr/{long_suffix}",
            f"{subdomains}com",
            f"/fr/{long_suffix}",
            "com/fr/",
            "allow",
        ),
    ]
    urls_df = with_extra_columns(
        pages(spark, [row[0] for row in expected]), "host", "verdict", "site"
    )
    result_df = url_rules.apply_url_rules(
        urls_df, with_extra_columns(spark.sql(jobs.URL_RULES), "rule")
    )
    assert set(result_df.columns) == {
        *urls_df.columns,
        *RESULT_COLUMNS,
    } and "Python" not in get_physical_plan(result_df)
    assert_rows(result_df.select(*RESULT_COLUMNS), expected)


@pytest.mark.usefixtures("without_broadcasts")
def test_matches_brute_force_with_prefix_collisions_ties_and_skew(spark):
    rng = Random(0)

    def generate_host_and_path(n_labels: int, n_chars: int) -> tuple[str, str]:
        host = ".".join(rng.choices("abcd", k=rng.randint(1, n_labels)))
        return host, ("/" + "".join(rng.choices("xy/", k=n_chars)))[: rng.randrange(6)]

    rules = [
        (*generate_host_and_path(3, 3), rng.choice(["allow", "block"]))
        for _ in range(150)
    ]
    expected = []
    for host, path in [generate_host_and_path(4, 5) for _ in range(1_000)] + [
        ("a.b.c", "/x")
    ] * 500:
        matching_rules = [
            (len(rule_host + prefix), len(rule_host), verdict, rule_host + prefix)
            for rule_host, prefix, verdict in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=("block", None))
        expected.append((f"http://{host}{path}", host, path, rule, verdict))

    rules_df = make_dataframe(
        spark, RULES_SCHEMA, [*rules, (None, "/", "block"), ("a", "/", None)]
    )
    urls_df = pages(spark, [row[0] for row in expected])
    assert_rows(
        url_rules.apply_url_rules(urls_df, rules_df, default="block", prefix_bytes=1),
        expected,
    )


def test_empty_inputs_return_no_rows_or_default_verdict(spark):
    assert url_rules.apply_url_rules(
        pages(spark, []), spark.sql(jobs.URL_RULES)
    ).isEmpty()
    result_df = url_rules.apply_url_rules(
        pages(spark, ["a://b/c"]), make_dataframe(spark, RULES_SCHEMA, [])
    )
    assert_rows(result_df, [("a://b/c", "b", "/c", None, "allow")])


@pytest.mark.parametrize(
    "rule", [("a/b", "", "block"), ("a", "b", "block"), ("a", "/", "maybe")]
)
def test_rejects_invalid_rule(spark, rule):
    with pytest.raises(Exception, match="not a valid URL rule"):
        url_rules.apply_url_rules(
            pages(spark, []), make_dataframe(spark, RULES_SCHEMA, [rule])
        )


def test_job_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        jobs.url_verdicts(spark, sample_dir), jobs_sql.URL_VERDICTS, sample_dir
    )
