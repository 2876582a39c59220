"""Adapters for using MLlib regressors as drop-in replacements for the boosted trees."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from footfall.models.boosting import LearningCurve, start_from_mean
from footfall.models.vectors import as_vector
from footfall.sources.files import Folder

# Regressors with a short name in run specs. Tree models treat missing values as very low values.
REGRESSORS = {
    "decision_tree": DecisionTreeRegressor,
    "gbt": GBTRegressor,
    "random_forest": RandomForestRegressor,
}
CURVE_FILE = "curve.json"


@dataclass(frozen=True)
class FittedRegressor:
    """An MLlib model with the boosted trees' reporting interface; the fit counts as one round."""

    model: Transformer
    curve: LearningCurve

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column computed from the ``values`` feature array."""
        features_df = df.withColumn("features", array_to_vector(col("values")))
        return self.model.transform(features_df).drop("features")

    def feature_gains(self, n_features: int) -> np.ndarray:
        """Split the training error reduction by feature importance; return zeros if unavailable."""
        if not hasattr(self.model, "featureImportances"):
            return np.zeros(n_features)
        baseline_error, final_error = self.curve.train_errors
        return (
            max(baseline_error - final_error, 0.0)
            * self.model.featureImportances.toArray()
        )

    def save(self, folder: Folder) -> None:
        """Save the model in MLlib format, along with its learning curve."""
        PipelineModel([self.model]).save(f"{folder.path}/pipeline")
        folder.write_text(CURVE_FILE, json.dumps(asdict(self.curve)))

    @classmethod
    def load(cls, folder: Folder) -> "FittedRegressor":
        """Load a model written by ``save``."""
        (model,) = PipelineModel.load(f"{folder.path}/pipeline").stages
        return cls(model, LearningCurve(**json.loads(folder.read_text(CURVE_FILE))))


def fit_regressor(
    examples: DataFrame, regressor: Estimator, arities: Sequence[int] = ()
) -> FittedRegressor:
    """Fit a model of ``target`` from ``values``, and record its training and validation errors.

    Rows flagged ``is_valid`` are held out for validation. With no training rows, the model
    predicts 0.
    """
    _, curve, _, n_features = start_from_mean(examples)
    model = SQLTransformer(statement="SELECT *, 0D AS prediction FROM __THIS__")
    if curve.train_rows:
        features = as_vector(col("values"), n_features, arities)
        train_df = examples.filter("NOT is_valid").select("*", features)
        model = regressor.fit(train_df, {regressor.labelCol: "target"})
    fitted = FittedRegressor(model, curve)
    sse = expr("sum(pow(target - prediction, 2))")
    sse_by_split = dict(
        fitted.transform(examples).groupBy("is_valid").agg(sse).collect()
    )
    curve.train_errors.append(sse_by_split.get(False, 0.0))
    curve.valid_errors.append(sse_by_split.get(True, 0.0))
    return fitted
