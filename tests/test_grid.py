"""Check that grid cells pack multiple bins into one integer and are sharded losslessly."""

import subprocess
import sys
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from leadrank.models import tree_passes
from leadrank.models.grid import Grid
from leadrank.sources.scratch import create_literal_table


@pytest.mark.parametrize("n_features, n_words", [(8, 1), (12, 2)])
def test_packed_bins_are_lossless_and_determine_shard(
    spark, monkeypatch, n_features, n_words
):
    monkeypatch.setattr(tree_passes, "CELLS_PER_PIECE", 100)
    features = [f"hash(id % 700, {n}) AS x{n}" for n in range(n_features)]
    df = spark.range(1_000).selectExpr("bigint(id % 3 = 0) AS response", *features)
    grid = Grid.of(df, df.columns[1:], 255)
    pdf = df.toPandas()
    assert len(grid.cells.columns) == n_words + 2

    keys = list(zip(*(bins.locate(pdf[bins.feature]).tolist() for bins in grid.bins)))
    hits = Counter(key for key, response in zip(keys, pdf.response) if response)
    cells = [(*key, n_rows, hits[key]) for key, n_rows in Counter(keys).items()]
    schema = (
        "".join(f"x{n} smallint, " for n in range(n_features)) + "n bigint, hits bigint"
    )
    expected_df = create_literal_table(spark, cells, schema).selectExpr(
        "pmod(xxhash64(*), 8)", "*"
    )
    shards = tree_passes.load_shards([grid])
    actual = [
        (shard.index, *cell)
        for shard in shards.collect()
        for cell in np.vstack([shard.bins, shard.n_rows, shard.n_hits]).T.tolist()
    ]
    shards.unpersist()
    assert sorted(actual) == sorted(map(tuple, expected_df.collect()))


def test_shuffle_blocks_are_compact_and_batch_size_does_not_affect_shards(
    spark, monkeypatch, setting
):
    monkeypatch.setattr(tree_passes, "CELLS_PER_PIECE", 100)
    # The first 300 rows map to the same cell, so its count does not fit in one byte.
    features = [f"hash(greatest(id, 299), {n}) AS x{n}" for n in range(3)]
    df = spark.range(800).selectExpr("bigint(id % 3 = 0) AS response", *features)
    grid = Grid.of(df, df.columns[1:], 32)

    def collect_shards() -> dict[int, list]:
        shards = tree_passes.load_shards([grid]).unpersist().collect()
        return {
            shard.index: np.vstack([shard.bins, shard.n_rows, shard.n_hits]).tolist()
            for shard in shards
        }

    expected = collect_shards()
    assert sum(sum(columns[-2]) for columns in expected.values()) == 800
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    monkeypatch.setattr(tree_passes, "CELLS_PER_SORTING", 50)
    blocks = tree_passes._build_shuffle_blocks(grid, 0).collect()
    assert len(blocks) > 5 * len(expected) and collect_shards() == expected
    assert sum(len(block.bins + block.counts) for block in blocks) < 6 * grid.n_cells


def test_importing_tree_models_does_not_import_spark_ml():
    script = """import sys, leadrank.models.boosting, leadrank.models.forest
assert "pyspark.ml" not in sys.modules"""
    subprocess.run(
        [sys.executable, "-c", script], cwd=Path(__file__).parents[1], check=True
    )
