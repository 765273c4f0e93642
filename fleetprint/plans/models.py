"""Jobs that validate and export the catalogue of saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetprint.learning.architecture import ModelError
from fleetprint.sources.model_store import validate_tensors
from fleetprint.sources.output import JobOutput
from fleetprint.sources.tables import read_table
from fleetprint.storage import broadcast_if_small, fingerprint


def validate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each saved model's tensors against its declared architecture."""
    models = read_table(spark, data_dir, "saved_models")
    return validate_tensors(models, read_table(spark, data_dir, "model_weights"))


def model_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the valid models to a new catalogue, reload it and checksum its tensors.

    The output directory can be passed to ``load_model``. Tensors are copied on the executors, so
    driver memory does not limit the number or size of the models.
    """
    output = JobOutput(spark, "model_round_trip", output_dir)
    validation_results = validate_saved_models(spark, data_dir)
    valid_models = broadcast_if_small(
        validation_results.filter("model_loads").select("model_name").distinct()
    )

    def export_and_verify(table_name: str) -> DataFrame:
        original = read_table(spark, data_dir, table_name).join(
            valid_models, "model_name", "left_semi"
        )
        output.table(f"{table_name}.parquet", original)
        reloaded = read_table(spark, output.folder, table_name)
        if fingerprint(reloaded) != fingerprint(original):
            raise ModelError(
                f"{table_name} did not come back from {output.folder} unchanged."
            )
        return reloaded

    tensors = export_and_verify("model_weights").join(
        export_and_verify("saved_models"), "model_name"
    )
    return tensors.selectExpr(
        "model_name",
        "tensor_name",
        "cell",
        "length_cap",
        "array_join(shape, 'x') AS shape",
        "bigint(size(weights)) AS n_values",
        """aggregate(transform(weights, (value, index) -> value * (index + 1)),
                     0d, (total, term) -> total + term) AS checksum""",
    )
