"""Spark ML preprocessing stages that are saved and loaded with a model as one pipeline."""

from __future__ import annotations

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from fleetprint.learning.model import TrajectoryModel
from fleetprint.operators.cleaning import clean
from fleetprint.operators.labels import features_with_trajectory_plate
from fleetprint.operators.point_ids import TIEBREAK_COLUMNS, with_line_ids
from fleetprint.operators.trajectories import Boundary


class PointCleaner(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Drops unusable fixes and sets out-of-range coordinates to zero."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return clean(dataset)


class TrajectoryFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Segments fixes into trajectories and outputs ``plate``, time and unscaled features per fix.

    Fixes without a ``point_id``, such as rows from CSV files, are ordered by their column values.
    """

    boundary = Param(
        Params._dummy(), "boundary", "what ends a trajectory", TypeConverters.toString
    )

    def __init__(self, boundary: Boundary = Boundary.PLATE_DAY):
        super().__init__()
        self._set(boundary=str(Boundary(boundary)))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        boundary = Boundary(self.getOrDefault(self.boundary))
        if "point_id" in dataset.columns:
            return features_with_trajectory_plate(dataset, boundary, "fix_time")
        return features_with_trajectory_plate(
            with_line_ids(dataset), boundary, "fix_time", tie_break=TIEBREAK_COLUMNS
        )


def chain(model: TrajectoryModel) -> PipelineModel:
    """Build a fitted pipeline that transforms raw fixes into one scored row per trajectory."""
    return PipelineModel([PointCleaner(), TrajectoryFeatures(model.boundary), model])
