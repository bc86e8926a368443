"""Allow or block URLs by host and path rules, without joining the pages to the rules.

A URL's *lookup keys* are the rule strings that would match it: a host suffix followed by a path
prefix. The keys of all pages form the universe of a Bloom filter cascade that tests whether a key
is a rule. A second cascade, built over the rules, tests whether a rule blocks.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    left,
    lit,
    regexp_extract,
    translate,
    zip_with,
)

from leadrank.llm.arrays import lengths_to_row_indices, find_runs
from leadrank.llm.bloom_cascade import BloomCascade, build_cascade
from leadrank.llm.texts import sliced_udf

ALLOW, BLOCK = "allow", "block"
# Maximum number of distinct (host label count, path length) pairs across the rules.
MAX_RULE_SHAPES = 20_000
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages_df: DataFrame, rules_df: DataFrame, default: str = ALLOW, url_col: str = "url"
) -> DataFrame:
    """Add or replace the ``host``, ``path``, ``rule`` and ``verdict`` columns of the pages.

    A rule ``(host, path, verdict)`` matches its host and all subdomains if its path is a prefix of
    the URL's. The longest rule wins, with ties broken by the longer host. A rule listed with both
    verdicts blocks. If no rule matches, ``rule`` is null and the verdict is ``default``. A null
    URL, or one without ``://``, has an empty host and path. Rules that contain a null or can never
    match are ignored. Duplicate pages are preserved.
    """
    valid_rules_df = rules_df.dropna(subset=["host", "path", "verdict"])
    valid_rules_df = valid_rules_df.filter(
        "NOT contains(host, '/') AND left(path, 1) IN ('', '/')"
    )
    rule_keys_df = valid_rules_df.select(
        concat(_ascii_lower(col("host")), "path").alias("key"), "verdict"
    )
    host = _ascii_lower(coalesce(regexp_extract(url_col, _HOST_AND_PATH, 1), lit("")))
    path = coalesce(regexp_extract(url_col, _HOST_AND_PATH, 2), lit(""))
    parsed_df = pages_df.withColumns({"host": host, "path": path})
    keys = _build_lookup_keys(valid_rules_df)

    rule_cascade = build_cascade(
        rule_keys_df, parsed_df.select(explode(keys).alias("key"))
    )
    block_cascade = build_cascade(
        rule_keys_df.filter(col("verdict") == BLOCK), rule_keys_df
    )
    cascades = pages_df.sparkSession.sparkContext.broadcast(
        (rule_cascade, block_cascade)
    )
    match_udf = sliced_udf(
        pages_df.sparkSession,
        lambda _, candidates: _match_longest_rule(candidates, *cascades.value, default),
        "rule string, verdict string",
    )
    decision = match_udf(concat("host", "path"), keys)
    return parsed_df.withColumns(
        {"rule": decision["rule"], "verdict": decision["verdict"]}
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _build_lookup_keys(rules_df: DataFrame) -> Column:
    """Build an array of a page's distinct lookup keys for all rule shapes, longest host first."""
    shapes = rules_df.selectExpr("size(split(host, '[.]'))", "length(path)").distinct()
    shapes = sorted(shapes.limit(MAX_RULE_SHAPES + 1).collect(), reverse=True)
    if len(shapes) > MAX_RULE_SHAPES:
        raise ValueError(
            f"the rules have over {MAX_RULE_SHAPES} host depths and path lengths"
        )
    host_depths, path_lengths = np.array(shapes, np.int32).reshape(-1, 2).T

    def build_key(host_depth: Column, path_length: Column) -> Column:
        host_suffix = call_function(
            "substring_index", col("host"), lit("."), -host_depth
        )
        return concat(host_suffix, left("path", path_length))

    return array_distinct(zip_with(lit(host_depths), lit(path_lengths), build_key))


def _match_longest_rule(
    candidates: pa.Array,
    rule_cascade: BloomCascade,
    block_cascade: BloomCascade,
    default: str,
) -> pa.Array:
    keys = candidates.flatten()
    page_indices = lengths_to_row_indices(candidates.value_lengths().to_numpy())
    matches = np.flatnonzero(rule_cascade.contains(keys))
    matches = matches[
        np.lexsort((-pc.utf8_length(keys).to_numpy()[matches], page_indices[matches]))
    ]
    best_matches = matches[find_runs(page_indices[matches])[0]]
    key_indices = np.full(len(candidates), -1)
    verdicts = np.full(len(candidates), default, object)
    key_indices[page_indices[best_matches]] = best_matches
    verdicts[page_indices[best_matches]] = np.where(
        block_cascade.contains(keys.take(best_matches)), BLOCK, ALLOW
    )
    rules = keys.take(pa.array(key_indices, mask=key_indices < 0))
    return pa.StructArray.from_arrays(
        [rules, pa.array(verdicts, pa.string())], ["rule", "verdict"]
    )
