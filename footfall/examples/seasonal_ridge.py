"""Example experiment: predict session revenue from recent spending and seasonality.

Defines a custom feature block and a custom regressor. The spec references both by import path,
so a module like this one can live in any package that the Spark driver can import.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param.shared import HasLabelCol
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_append, avg, col, covar_pop, lit

from footfall.functions import clock
from footfall.functions.measures import REVENUE_PER_UNIT
from footfall.operators.activity import activity_windows
from footfall.plans.blocks import FeatureBlock
from footfall.plans.spec import BlockSpec, FoldSettings, RunSpec


def spending_and_season(sessions: DataFrame) -> DataFrame:
    """Compute the visitor's trailing 30-day revenue and a cyclic month encoding per session."""
    activity_df = activity_windows(
        sessions, "past", [30], measures=["transaction_revenue"]
    )
    past_revenue = (col("transaction_revenue_sum_past30") / REVENUE_PER_UNIT).alias(
        "revenue_past30"
    )
    month_features = clock.cyclic_features(
        clock.utc_timestamp("visit_start_time"), ["month"]
    )
    season_df = sessions.withColumns(month_features).select(
        "session_key", *month_features
    )
    return activity_df.select("session_key", past_revenue).join(
        season_df, "session_key"
    )


SPENDING_AND_SEASON = FeatureBlock(spending_and_season)


class RidgeModel(Model):
    """Linear model that predicts an intercept plus the weighted sum of the features."""

    def __init__(self, intercept: float, weights: list[float]) -> None:
        super().__init__()
        self.intercept, self.weights = intercept, weights

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features = vector_to_array(col("features"))
        terms = [features[i] * weight for i, weight in enumerate(self.weights)]
        return dataset.withColumn("prediction", sum(terms, lit(self.intercept)))


class Ridge(Estimator, HasLabelCol):
    """Ridge regression: minimises the MSE plus ``penalty`` times the sum of squared weights.

    Features are not standardised and the intercept is not penalised. A single aggregation computes
    the covariance matrix, and the weights are solved in closed form, even with constant features.
    """

    def __init__(self, penalty: float = 1.0) -> None:
        super().__init__()
        if penalty <= 0:
            raise ValueError("penalty must be above 0")
        self.penalty = penalty

    def _fit(self, dataset: DataFrame) -> RidgeModel:
        n_features = len(dataset.first().features)
        features_and_label = array_append(
            vector_to_array(col("features")), col(self.getLabelCol())
        )
        values = [col("values")[i] for i in range(n_features + 1)]
        means, upper_triangle = (
            dataset.select(features_and_label.alias("values"))
            .select(
                array(*map(avg, values)),
                array(
                    *[
                        covar_pop(*pair)
                        for pair in combinations_with_replacement(values, 2)
                    ]
                ),
            )
            .first()
        )
        covariances = np.empty((n_features + 1, n_features + 1))
        upper_indices = np.triu_indices(n_features + 1)
        covariances[upper_indices] = covariances.T[upper_indices] = upper_triangle
        regularised_cov = covariances[:-1, :-1] + self.penalty * np.eye(n_features)
        weights = np.linalg.solve(regularised_cov, covariances[:-1, -1])
        return RidgeModel(float(means[-1] - weights @ means[:-1]), weights.tolist())


SEASONAL_RIDGE = RunSpec(
    blocks=(
        BlockSpec(
            "basic", only=("hits", "pageviews", "bounces", "new_visits", "is_mobile")
        ),
        BlockSpec("spending_and_season", source=f"{__name__}:SPENDING_AND_SEASON"),
    ),
    folds=FoldSettings("time"),
    model=f"{__name__}:Ridge",
    model_params={"penalty": 0.1},
    missing_value=0.0,
)
