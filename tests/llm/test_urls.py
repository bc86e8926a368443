import pyarrow as pa
import pytest

from leadrank.llm.bloom_cascade import build_cascade
from leadrank.llm.jobs import URL_RULES
from leadrank.llm.urls import apply_url_rules

RULES_SCHEMA = "host string, path string, verdict string"
# Synthetic URLs mapped to their expected host, path, rule and verdict.
EXPECTED_VERDICTS = {
    "http://A.Example.NET/en/x?q=/de/": (
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "http://example.net": ("example.net", "", None, "allow"),
    "http://example.net?/en/": ("example.net", "", None, "allow"),
    "http://example.net:80/": ("example.net:80", "/", None, "allow"),
    "x://net/#://org/fr/": ("net", "/", "net/", "block"),
    "http://a.b.example.com/de/\n": (
        "a.b.example.com",
        "/de/\n",
        "example.com/de/",
        "block",
    ),
    "http://example.com/de": ("example.com", "/de", None, "allow"),
    "http://É.org/fr/é": ("É.org", "/fr/é", "org/fr/", "allow"),
    "http://" + "a." * 50_000 + "net/": ("a." * 50_000 + "net", "/", "net/", "block"),
    "example.net/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_longest_matching_rule_takes_precedence(spark):
    pages_df = spark.createDataFrame(
        [(url, 1, 2) for url in EXPECTED_VERDICTS] * 2, ["url", "host", "key"]
    )
    verdicts_df = apply_url_rules(
        pages_df, spark.createDataFrame(list(URL_RULES), RULES_SCHEMA)
    )
    rows = verdicts_df.collect()
    assert len(rows) == 2 * len(EXPECTED_VERDICTS) and {row.key for row in rows} == {2}
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == EXPECTED_VERDICTS
    assert "Join" not in verdicts_df._jdf.queryExecution().executedPlan().toString()


def test_handles_tied_conflicting_and_null_rules(spark):
    rules = [("a.org", "/", "allow"), ("org", "/xy", "block"), (None, "/", "block")]
    rules += [("B.org", "", "allow"), ("b.org", "", "block")]
    pages_df = spark.createDataFrame(
        [("s://a.org/xy",), ("s://b.org",), ("s://c.org",)], ["url"]
    )
    rows = apply_url_rules(
        pages_df, spark.createDataFrame(rules, RULES_SCHEMA), default="block"
    ).collect()
    expected = [("a.org/", "allow"), ("b.org", "block"), (None, "block")]
    assert [(row.rule, row.verdict) for row in rows] == expected


def test_handles_empty_pages_or_rules(spark):
    pages_df = spark.createDataFrame([("s://net/",)], ["url"])
    rules_df = spark.createDataFrame(list(URL_RULES), RULES_SCHEMA)
    assert apply_url_rules(pages_df.limit(0), rules_df).count() == 0
    assert apply_url_rules(pages_df, rules_df.limit(0)).first().verdict == "allow"


def test_bloom_cascade_is_exact_and_compact(spark):
    universe_df = spark.range(60_000).selectExpr("id", "string(id) AS key")
    members_df = universe_df.filter("id % 7 = 0")
    cascade = build_cascade(members_df, universe_df)
    is_member = cascade.contains(pa.array(map(str, range(60_000))))
    assert is_member.tolist() == [number % 7 == 0 for number in range(60_000)]
    assert len(cascade.levels) > 2 and cascade.n_bytes < 2 * members_df.count()
    with pytest.raises(ValueError, match="split the list"):
        build_cascade(members_df, universe_df, max_bytes=100)
