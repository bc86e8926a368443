from pathlib import Path
from types import SimpleNamespace

import pytest

from leadrank.sources import scratch
from leadrank.sources.publishing import (
    POINTER,
    publish,
    publish_once,
    read_published,
    compute_fingerprint,
)


def test_publish_can_read_and_replace_previous_version(spark, out_dir):
    previous_df = publish(spark.range(5), out_dir)
    publish(previous_df.filter("id < 2"), out_dir)
    assert read_published(spark, out_dir).count() == 2


def test_failed_write_keeps_previous_version_readable(spark, out_dir):
    publish(spark.range(5), out_dir)
    with pytest.raises(Exception, match="stopped"):
        publish(
            spark.range(9).selectExpr("if(id = 8, raise_error('stopped'), id) AS id"),
            out_dir,
        )
    assert read_published(spark, out_dir).count() == 5
    assert (
        publish(spark.range(7), out_dir).count()
        == read_published(spark, out_dir).count()
        == 7
    )


def test_publish_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    publish(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_run_deletes_only_its_own_old_versions(spark, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/v000001")
    (tmp_path / "v000001" / "_PUBLISHED").touch()
    for n_rows in range(2, 8):
        publish(spark.range(n_rows), str(tmp_path))
    assert [int(folder.name[1:]) for folder in sorted(tmp_path.glob("v*"))] == [
        1,
        5,
        6,
        7,
    ]
    assert (
        spark.read.parquet(str(tmp_path / (tmp_path / POINTER).read_text())).count()
        == 7
    )


@pytest.mark.parametrize("torn", ["", "v000"])
def test_truncated_pointer_falls_back_to_latest_version(spark, tmp_path, torn):
    for n_rows in (1, 2):
        publish(spark.range(n_rows), str(tmp_path))
    (tmp_path / POINTER).write_text(torn)
    assert read_published(spark, str(tmp_path)).count() == 2


def test_read_before_publish_raises_file_not_found(spark, out_dir):
    with pytest.raises(FileNotFoundError, match="nothing has been published"):
        read_published(spark, out_dir)


def test_stage_is_skipped_only_when_inputs_and_settings_are_unchanged(
    spark, tmp_path, out_dir
):
    source = tmp_path / "input.txt"
    source.write_text("one")

    def run_stage(n_rows: int, setting: str) -> int:
        fingerprint = compute_fingerprint(spark, [str(source)], setting)
        return publish_once(
            spark, out_dir, fingerprint, lambda: spark.range(n_rows)
        ).count()

    assert [run_stage(1, "a"), run_stage(2, "a"), run_stage(3, "b")] == [1, 1, 3]
    source.write_text("another")
    assert run_stage(4, "b") == 4


def test_scratch_tables_are_written_to_shared_directory(spark):
    shared_dir = spark.conf.get(scratch.SHARED_FOLDER_SETTING, None)
    shared_dir = shared_dir or spark.sparkContext.getCheckpointDir()
    for file in scratch.materialize(spark.range(3)).inputFiles():
        assert Path(file.removeprefix("file:")).is_relative_to(
            shared_dir.removeprefix("file:")
        )


def test_scratch_scope_drops_only_its_own_tables(spark, out_dir):
    outer_df = scratch.materialize(spark.range(3))
    published_df = publish(spark.range(4), out_dir)
    with scratch.scratch_scope():
        files = scratch.materialize(spark.range(5)).inputFiles()
        retained_df = scratch.keep(scratch.materialize(spark.range(6)))
        scratch.drop_materialized(published_df)
    assert files and not any(
        Path(file.removeprefix("file:")).exists() for file in files
    )
    assert (outer_df.count(), published_df.count(), retained_df.count()) == (3, 4, 6)


def test_cluster_requires_shared_directory_setting():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.new_scratch_path(cluster_session, "table")


def test_only_summaries_within_row_and_byte_limits_are_broadcast(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SMALL_TABLE_ROWS", 3)
    monkeypatch.setattr(scratch, "SMALL_TABLE_BYTES", 100)
    summaries = [
        spark.range(3),
        spark.range(4),
        spark.range(1).selectExpr("repeat('x', 200) AS x"),
    ]
    results = [scratch.broadcast_or_materialize(summary) for summary in summaries]
    assert [df.count() for df in results] == [3, 4, 1]
    assert [bool(df.inputFiles()) for df in results] == [False, True, True]


def test_oversized_summary_data_is_not_collected_to_driver(
    spark, monkeypatch, results_of
):
    monkeypatch.setattr(scratch, "SMALL_TABLE_BYTES", 100)
    summary = spark.range(4).selectExpr("id", "array(repeat('x', 40)) AS notes")
    collected = results_of(type(summary), "collect")
    assert scratch.broadcast_or_materialize(summary).count() == 4
    assert collected == [[(None,)] * 4]
