import json
from datetime import datetime

import pytest

from fleetprint import cli
from tests import made_up
from tests.support import read_report, collect_sorted_rows

SHIFT_STARTS = {0: 2, 1: 10, 2: 18}


def run(command: str) -> None:
    cli.main(command.split())


@pytest.fixture
def logs(tmp_path):
    """Write daily CSV files for three vehicles that work different shifts."""
    logs_dir = tmp_path / "logs"
    logs_dir.mkdir()
    for day in range(1, 5):
        lines = [
            ",".join(map(str, (plate, *fix)))
            for plate, hour in SHIFT_STARTS.items()
            for fix in made_up.generate_trace(
                day * 3 + plate, datetime(2024, 8, day, hour), 80
            )
        ]
        (logs_dir / f"2024_08_0{day}.csv").write_text(
            "\n".join([made_up.HEADER, *lines])
        )
    return logs_dir


def test_end_to_end_from_daily_files_to_trace_classification(spark, logs, tmp_path):
    run(f"preprocess --logs {logs} --output {tmp_path}/prepared --boundary status_only")
    assert read_report(tmp_path / "prepared")["rows_kept"] == 960

    train_args = (
        "--hidden-size 8 --num-layers 1 --epochs 6 --learning-rate 0.03 --n-classes 3"
    )
    features_dir = tmp_path / "prepared" / "features"
    run(
        f"train --features {features_dir} --output {tmp_path}/csv --learners 1 {train_args}"
    )
    assert read_report(tmp_path / "csv")["test"]["accuracy_percent"] > 90
    run(
        f"train --logs {logs} --output {tmp_path}/trained --cell lstm --learners 2 {train_args}"
    )
    assert read_report(tmp_path / "trained")["test"]["accuracy_percent"] > 90

    model_arg = f"--model {tmp_path}/trained/model"
    run(f"evaluate --logs {logs} {model_arg} --output {tmp_path}/evaluated")
    assert read_report(tmp_path / "evaluated")["accuracy_percent"] > 90
    run(f"ingest --logs {logs} --output {tmp_path}/fixes")
    run(
        f"evaluate --points {tmp_path}/fixes/table {model_arg} --output {tmp_path}/from_table"
    )
    assert read_report(tmp_path / "from_table") == read_report(tmp_path / "evaluated")

    run(f"bundle {model_arg} --output {tmp_path}/chain")
    run(f"predict --chain {tmp_path}/chain --logs {logs} --output {tmp_path}/predicted")
    correct_df = spark.read.parquet(f"{tmp_path}/predicted/predictions").filter(
        "prediction = plate"
    )
    assert correct_df.count() == read_report(tmp_path / "evaluated")["n_correct"]

    with open(tmp_path / "traces.json", "w") as file:
        for plate, hour in SHIFT_STARTS.items():
            fixes = made_up.generate_trace(99, datetime(2024, 9, 1, hour + 1), 10)
            points = [
                dict(zip(["longitude", "latitude", "fix_time", "status"], f))
                for f in fixes
            ]
            print(json.dumps({"request_id": plate, "points": points}), file=file)
    run(
        f"classify --traces {tmp_path}/traces.json --format json {model_arg} --output {tmp_path}/out"
    )
    predictions_df = spark.read.csv(
        f"{tmp_path}/out/answers", header=True, inferSchema=True
    )
    assert collect_sorted_rows(predictions_df, "request_id", "prediction") == [
        (0, 0),
        (1, 1),
        (2, 2),
    ]


def test_ingest_appends_only_new_files(spark, logs, tmp_path):
    run(f"ingest --logs {logs} --output {tmp_path}/fixes")
    (logs / "resent.csv").write_text((logs / "2024_08_01.csv").read_text())
    run(f"ingest --logs {logs} --output {tmp_path}/fixes")
    ingested_df = spark.read.parquet(f"{tmp_path}/fixes/table")
    assert collect_sorted_rows(ingested_df.groupBy("batch").count()) == [
        (0, 960),
        (1, 240),
    ]


def test_run_command_executes_builtin_job(spark, odd_dir, tmp_path):
    run(f"run validate_points --data {odd_dir} --output {tmp_path}")
    n_errors = sum(read_report(tmp_path / "validate_points").values())
    assert spark.read.parquet(f"{tmp_path}/result").count() == n_errors > 0


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        run("run --help")
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and job.__doc__[:30] in help_text
        for name, job in cli.discover_jobs().items()
    )
