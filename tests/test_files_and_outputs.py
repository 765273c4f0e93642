"""Tests for reading CSV directories and writing job outputs to disk."""

import os
from datetime import datetime
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from fleetprint import storage
from fleetprint.operators.trajectories import TrackLog
from fleetprint.plans import features, ingest, points, trajectories_sql
from fleetprint.sources.archive import unpack
from fleetprint.sources.daily_files import DailyFolder
from fleetprint.sources.output import JobOutput
from fleetprint.sources.tables import create_local_df
from tests import made_up
from tests.support import (
    assert_same_table,
    create_input_df,
    read_report,
    collect_sorted_rows,
    run_sql,
    session_settings,
)

LINE = "3,8.5,47.4,2024-08-01 10:00:00,1"


def make_daily_folder(spark, path, files):
    for name, text in files.items():
        (path / name).parent.mkdir(parents=True, exist_ok=True)
        (path / name).write_text(text)
    return DailyFolder(spark, str(path))


def test_reads_only_top_level_csv_files(spark, tmp_path):
    names = [
        "a b+c%20.csv",
        "a.CSV",
        "a.csv.bak",
        "old/a.csv",
        "day=1/a.csv",
        "dir.csv/a.csv",
    ]
    files = dict.fromkeys(names, f"{made_up.HEADER}\n{LINE}\n3,8.5\n") | {
        "empty.csv": ""
    }
    loaded_df = ingest.load_folder(
        make_daily_folder(spark, tmp_path / "my logs", files), tmp_path / "out"
    )
    assert collect_sorted_rows(loaded_df) == [
        (names[0], 3, 8.5, 47.4, datetime(2024, 8, 1, 10), 1.0)
    ]
    counts_df = spark.read.parquet(str(tmp_path / "out" / "file_counts"))
    assert collect_sorted_rows(counts_df) == [
        (names[0], 2, 1, 1),
        ("empty.csv", 0, 0, 0),
    ]
    assert read_report(tmp_path / "out") == {"files": 2, "rows_read": 2, "rows_kept": 1}


@pytest.mark.parametrize("max_broadcast_rows", [0, storage.MAX_BROADCAST_ROWS])
def test_header_applies_to_every_file_split(
    spark, tmp_path, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(storage, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    lines = [f"47.4,2024-08-01 10:00:00,8.5,0,{plate}" for plate in range(500)]
    text = "\n" * 3000 + "\r\n".join(["latitude,time,longitude,status,plate", *lines])
    folder = make_daily_folder(spark, tmp_path, {"large.csv": text})
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        assert folder.lines().select("split_start").distinct().count() > 5
        loaded_rows = collect_sorted_rows(
            ingest.load_folder(folder), "plate", "longitude", "latitude"
        )
    assert loaded_rows == [(plate, 8.5, 47.4) for plate in range(500)]


def test_preprocessing_ignores_file_layout_and_overwrites_output(spark, tmp_path):
    lines = [
        f"1,{x},{y},{t},{s}"
        for x, y, t, s in made_up.generate_trace(0, datetime(2024, 8, 1), 40)
    ] * 2
    single_file = {"all.csv": "\n".join([made_up.HEADER, *lines])}
    multiple_files = {
        f"{k}.csv": "\n".join([made_up.HEADER, *lines[::-1][k::3]]) for k in range(3)
    }
    output_dir = tmp_path / "out"
    expected = ingest.preprocess_folder(
        make_daily_folder(spark, tmp_path / "a", single_file), output_dir
    ).toArrow()
    actual_df = ingest.preprocess_folder(
        make_daily_folder(spark, tmp_path / "b", multiple_files), output_dir
    )
    assert len(expected) == 80
    assert_same_table(actual_df, expected)


def test_unpack_prevents_path_traversal(spark, tmp_path):
    files_df = create_input_df(
        spark, "day_files", [("../up.csv", "x"), (f"{tmp_path}/absolute.csv", "x")]
    )
    unpack(files_df, str(tmp_path / "my folder"))
    assert os.listdir(tmp_path) == ["my folder"]


def test_unpack_supports_long_unicode_file_names(spark, tmp_path):
    names = ["日" * 83 + ".csv", "日" * 82 + ".csv"]
    files_df = create_input_df(
        spark, "day_files", zip(names, [f"{made_up.HEADER}\n{LINE}", ""])
    )
    loaded_df = ingest.load_folder(
        unpack(files_df, str(tmp_path / "files")), tmp_path / "out"
    )
    assert collect_sorted_rows(loaded_df, "file_name") == [(names[0],)]
    counts_df = spark.read.parquet(str(tmp_path / "out" / "file_counts"))
    assert collect_sorted_rows(counts_df) == [(names[1], 0, 0, 0), (names[0], 1, 1, 1)]


def test_csv_preserves_double_precision(spark, tmp_path):
    values = [-1.7976931348623157e308, 5e-324, 1e-7, 0.1 + 0.2, 1 / 3]
    df = create_local_df(spark, zip(values), "value double")
    assert collect_sorted_rows(
        JobOutput(spark, "test", tmp_path).csv("values", df)
    ) == list(zip(values))


def test_clean_table_is_partitioned_by_date_and_usable_downstream(
    spark, odd_dir, tmp_path
):
    (tmp_path / "points" / "fix_date=1999-01-01").mkdir(parents=True)
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        clean_df = points.clean_points(spark, odd_dir, tmp_path)
    partition_names = {path.name for path in (tmp_path / "points").glob("fix_date=*")}
    assert partition_names == {
        f"fix_date={day}" for (day,) in collect_sorted_rows(clean_df, "fix_date")
    }
    expected = run_sql(odd_dir, trajectories_sql.TRAJECTORY_SUMMARY)
    assert_same_table(TrackLog(clean_df).trips(), expected)


def test_every_fix_is_either_valid_or_quarantined(spark, odd_dir, tmp_path):
    errors_df = points.validate_points(spark, odd_dir, tmp_path / "faults")
    valid_df = features.point_features(spark, odd_dir, tmp_path / "kept")
    quarantine_df = spark.read.parquet(str(tmp_path / "faults" / "quarantine"))
    raw_by_id = {row[0]: row for row in made_up.make_edge_case_points()}
    assert sorted(
        collect_sorted_rows(quarantine_df, "point_id")
        + collect_sorted_rows(valid_df, "point_id")
    ) == sorted(zip(raw_by_id))
    assert all(
        str(row[:-1]) == str(raw_by_id[row[0]])
        for row in collect_sorted_rows(quarantine_df)
    )
    assert read_report(tmp_path / "faults") == dict(
        collect_sorted_rows(errors_df.groupBy("reason").count())
    )
    assert read_report(tmp_path / "kept") == {
        "rows_read": len(raw_by_id),
        "rows_kept": valid_df.count(),
    }


def test_sort_order_is_preserved_across_part_files(spark, odd_dir, tmp_path):
    n_rows = points.order_points(spark, odd_dir, tmp_path).count()
    files = sorted((tmp_path / "points").glob("part-*"))
    row_indices = [
        index
        for file in files
        for index in pq.read_table(file)["row_index"].to_pylist()
    ]
    assert len(files) > 1
    assert row_indices == list(range(n_rows))


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert storage.new_scratch_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_root(SimpleNamespace(sparkContext=context, conf={}))
