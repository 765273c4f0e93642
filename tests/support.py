"""Helpers that build input tables and compare results."""

import io
import json
import math
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from fleetprint.sources.tables import SCHEMAS, create_local_df

_FIX_FIELDS = [
    ("longitude", "f8"),
    ("latitude", "f8"),
    ("fix_time", "str"),
    ("status", "f8"),
]
_MODEL_SIZE_FIELDS = [
    (name, "i4") for name in ("input_size", "hidden_size", "num_layers", "output_size")
]
_DOUBLES = pa.list_(pa.float64())
_FILE_COLUMNS = {
    "gps_points": [
        ("point_id", "i8"),
        ("plate", "i8"),
        *_FIX_FIELDS,
        ("file_day", "date32"),
    ],
    "plate_labels": [("plate", "i8"), ("label", "i8")],
    "day_files": [("file_name", "str"), ("file_text", "str")],
    "trace_requests": [
        ("request_id", "i8"),
        ("points", pa.list_(pa.struct(_FIX_FIELDS))),
    ],
    "saved_models": [
        ("model_name", "str"),
        ("cell", "str"),
        *_MODEL_SIZE_FIELDS,
        ("dropout", "f8"),
    ]
    + [("length_cap", "i4"), ("range_min", _DOUBLES), ("range_max", _DOUBLES)],
    "model_weights": [("model_name", "str"), ("tensor_name", "str")]
    + [("shape", pa.list_(pa.int32())), ("weights", _DOUBLES)],
}


def write_tables(folder, **tables) -> str:
    """Write each list of row tuples to a Parquet file in ``folder`` and return the folder path."""
    for name, rows in tables.items():
        schema = pa.schema(_FILE_COLUMNS[name])
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, Path(folder, f"{name}.parquet"))
    return str(folder)


def create_input_df(spark, table_name: str, rows) -> DataFrame:
    """Create a DataFrame from row tuples using the named input table's schema."""
    return create_local_df(spark, rows, SCHEMAS[table_name])


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, optionally selecting only ``columns``."""
    return sorted(map(tuple, df.select(*columns or ["*"]).collect()))


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    """Temporarily override Spark SQL settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


@contextmanager
def executed_plans(spark):
    """Yield a list that is populated on exit with the physical plans executed in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_recent_executions():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList(
            max(status_store.executionsCount() - 200, 0), 200
        )
        return [executions.apply(k) for k in range(executions.size())]

    existing_ids = {execution.executionId() for execution in get_recent_executions()}
    yield plans
    plans += [
        x.physicalPlanDescription()
        for x in get_recent_executions()
        if x.executionId() not in existing_ids
    ]


def read_report(folder) -> dict:
    return json.loads(Path(folder, "report.json").read_text())


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match within float tolerance, ignoring row order."""
    actual = actual_df.toArrow()
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    fields = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in fields]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in fields:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            tolerance = 2e-7 if field.type == pa.float32() else 1e-8
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, tolerance, tolerance, err_msg=field.name
            )
        else:
            assert actual_col.equals(expected_col), field.name


def reference_logits(cell: str, tensors: dict, sequence) -> list[float]:
    """Compute logits for one sequence with a scalar implementation of a stacked GRU or LSTM."""

    def affine(weight, bias, inputs):
        return [
            b + sum(w * x for w, x in zip(row, inputs)) for row, b in zip(weight, bias)
        ]

    def sigmoid(x):
        return 1 / (1 + math.exp(-x))

    hidden_size = len(tensors["fc.weight"][0])
    for layer in range(len(tensors) // 4):
        w_ih, b_ih, w_hh, b_hh = (
            tensors[f"{cell}.{name}_l{layer}"]
            for name in ("weight_ih", "bias_ih", "weight_hh", "bias_hh")
        )
        h = [0.0] * hidden_size
        c = [0.0] * hidden_size
        outputs = []
        for x in sequence:
            u, v = affine(w_ih, b_ih, x), affine(w_hh, b_hh, h)
            for j in range(hidden_size):
                a = [p + q for p, q in zip(u[j::hidden_size], v[j::hidden_size])]
                if cell == "gru":
                    n = math.tanh(
                        u[2 * hidden_size + j] + sigmoid(a[0]) * v[2 * hidden_size + j]
                    )
                    h[j] = (1 - sigmoid(a[1])) * n + sigmoid(a[1]) * h[j]
                else:
                    c[j] = sigmoid(a[1]) * c[j] + sigmoid(a[0]) * math.tanh(a[2])
                    h[j] = sigmoid(a[3]) * math.tanh(c[j])
            outputs.append(list(h))
        sequence = outputs
    return affine(tensors["fc.weight"], tensors["fc.bias"], sequence[-1])
