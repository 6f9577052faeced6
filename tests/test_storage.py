"""Test that writes are atomic and never delete existing data."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error, rand, when

from quayside.errors import JobError, OutputExistsError
from quayside.sources import files, scratch
from quayside.sources.sinks import sanitize_file_name_part, publish_csv, publish_parquet
from quayside.sources.versioned import VersionedTable


def values(spark, rows_sql):
    return spark.sql(f"VALUES {rows_sql} AS t(part, number)")


def inject_failure(df):
    return df.withColumn(
        "number", when(rand() < 2, raise_error("stopped")).otherwise(1)
    )


def read_sorted_rows(table):
    return sorted(map(tuple, table.read().collect()))


@pytest.fixture
def table(spark, tmp_path):
    versioned_table = VersionedTable(
        spark, str(tmp_path / "table"), "part string, number int", "part"
    )
    versioned_table.overwrite(values(spark, "('01', 1), ('02', 2)"))
    return versioned_table


def test_append_replace_and_overwrite(spark, table):
    table.append(values(spark, "('02', 3), ('03', 4)"))
    table.replace_partitions(values(spark, "('01', 5)"))
    assert read_sorted_rows(table) == [("01", 5), ("02", 2), ("02", 3), ("03", 4)]
    assert table.read(["03", "09"]).count() == 1
    table.overwrite(table.read().filter("number = 3"))
    assert read_sorted_rows(table) == [("02", 3)]


def test_replaced_partitions_are_listed_as_unused(spark, table):
    assert table.unused_folders() == []
    table.replace_partitions(values(spark, "('01', 5)"))
    (unused_dir,) = table.unused_folders()
    assert spark.read.parquet(unused_dir).collect() == [(1,)]


def test_reads_have_snapshot_isolation(spark, table):
    snapshot_df = table.read()
    table.overwrite(values(spark, "('09', 9)"))
    assert snapshot_df.count() == 2


def test_failed_write_leaves_table_files_unchanged(spark, table):
    paths_before = sorted(Path(table.path).rglob("*"))
    with pytest.raises(Exception, match="stopped"):
        table.replace_partitions(inject_failure(values(spark, "('01', 5)")))
    assert sorted(Path(table.path).rglob("*")) == paths_before


def test_failure_before_manifest_commit_leaves_table_unchanged(spark, table, stop_once):
    with stop_once(files, "move"):
        table.append(values(spark, "('03', 3)"))
    assert read_sorted_rows(table) == [("01", 1), ("02", 2)]
    table.append(values(spark, "('03', 3)"))
    assert read_sorted_rows(table) == [("01", 1), ("02", 2), ("03", 3)]


def test_concurrent_write_conflict_preserves_first_commit(spark, table):
    with pytest.raises(OSError, match="another job"):
        table.append(
            values(spark, "('03', 3)"),
            check=lambda _: table.append(values(spark, "('04', 4)")),
        )
    assert read_sorted_rows(table) == [("01", 1), ("02", 2), ("04", 4)]


def test_append_is_idempotent_for_replayed_batch(spark, table):
    for batch_id in (0, 0, 1):
        table.append(values(spark, f"('03', {batch_id})"), batch_id=batch_id)
    assert read_sorted_rows(table)[2:] == [("03", 0), ("03", 1)]
    with pytest.raises(JobError, match="checkpoint"):
        table.append(values(spark, "('03', 2)"), batch_id=0)


def test_table_creation_rejects_non_empty_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(OutputExistsError):
        VersionedTable(spark, str(tmp_path), "part string, number int").overwrite(
            values(spark, "('01', 1)")
        )


def test_rerun_replaces_output_and_archives_previous_version(spark, tmp_path):
    publish_parquet(values(spark, "('01', 1)"), str(tmp_path), "out")
    with pytest.raises(Exception, match="stopped"):
        publish_parquet(
            inject_failure(values(spark, "('01', 2)")), str(tmp_path), "out"
        )
    assert [path.name for path in tmp_path.iterdir()] == ["out"]
    assert publish_parquet(
        values(spark, "('01', 3)"), str(tmp_path), "out"
    ).rows.collect() == [("01", 3)]
    (superseded_dir,) = tmp_path.glob("_superseded/*/out")
    assert spark.read.parquet(str(superseded_dir)).collect() == [("01", 1)]


def test_csv_preserves_whitespace_and_escapes_quotes(spark, tmp_path):
    path = publish_csv(
        values(spark, """(' Ñ "a", b ', 1)"""),
        str(tmp_path),
        "out",
        byte_order_mark=True,
    ).path
    (part_file,) = Path(path).glob("part-*")
    assert part_file.read_bytes() == '\ufeffpart,number\n" Ñ ""a"", b ",1\n'.encode()


def test_file_name_sanitization_prevents_path_traversal():
    assert sanitize_file_name_part(" ../Compañía d'oro_2-b% ") == "Compañía_doro_2-b"


def test_scratch_dirs_are_created_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch.create_scratch_folder(spark, "test").startswith(checkpoint_dir)


@pytest.mark.parametrize("setting", [None, "hdfs://cluster.example/checkpoints"])
def test_cluster_requires_checkpoint_dir(setting):
    cluster_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": setting},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    if setting:
        assert scratch.checkpoint_root(cluster_session) == setting
    else:
        with pytest.raises(JobError, match="spark.checkpoint.dir"):
            scratch.checkpoint_root(cluster_session)


def test_materialize_iteration_keeps_only_latest_scratch_table(spark, own_scratch):
    df = scratch.materialize(values(spark, "('01', 1)"), "test")
    for _ in range(2):
        df = scratch.materialize_iteration(
            df,
            lambda prev_df: scratch.materialize(prev_df, "test").union(prev_df),
            "test",
        )
    assert df.count() == 4
    assert len(files.list_visible_names(spark, own_scratch)) == 1


def test_replace_partitions_after_unpartitioned_write_and_table_move(
    spark, table, tmp_path
):
    table.overwrite(
        values(spark, "('01', 1), ('02', null), ('02', null), ('03', 3)"),
        partitioned=False,
    )
    assert table.version().changed_since(table.version(1)) is None
    moved_table = VersionedTable(
        spark, str(Path(table.path).rename(tmp_path / "moved")), table.schema, "part"
    )
    moved_table.replace_partitions(values(spark, "('01', 5)"))
    moved_table.append(values(spark, "('03', 4)"))
    assert read_sorted_rows(moved_table) == [
        ("01", 5),
        ("02", None),
        ("02", None),
        ("03", 3),
        ("03", 4),
    ]
    assert moved_table.read(["03"]).count() == 2
    assert moved_table.version().changed_since(moved_table.version(2)) == ["01", "03"]

    unpartitioned_dir = f"{moved_table.path}/_data/{moved_table.version().mixed}"
    assert unpartitioned_dir not in moved_table.unused_folders()
    moved_table.overwrite(moved_table.read().limit(0), partitioned=False)
    assert (
        read_sorted_rows(moved_table) == []
        and unpartitioned_dir in moved_table.unused_folders()
    )
