"""Model run configuration: feature selection, cross-validation and tree hyperparameters."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from pkgutil import resolve_name
from typing import Any

from pyspark.ml import Estimator

from footfall.models.regressors import REGRESSORS
from footfall.models.stretches import TreeSettings
from footfall.models.vectors import MISSING_SENTINEL
from footfall.operators.folds import FOLD_METHODS, NUM_FOLDS, SEED

BOOSTED_TREES = "boosted_trees"


@dataclass(frozen=True)
class BlockSpec:
    """A feature block to use. A prefix or suffix is joined to feature names with an underscore.

    For a custom block, set ``source`` to the import path of a ``FeatureBlock``, such as
    ``"shop.features:BASKETS"``. ``only`` selects a subset of the block's features.
    """

    name: str
    prefix: str = ""
    suffix: str = ""
    source: str = ""
    only: tuple[str, ...] = ()

    def renamed(self, feature: str) -> str:
        return "_".join(part for part in (self.prefix, feature, self.suffix) if part)


@dataclass(frozen=True)
class FoldSettings:
    """Settings for assigning train visitors to folds; see ``operators.folds.visitor_folds``."""

    method: str = "group"
    count: int = NUM_FOLDS
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.method not in FOLD_METHODS:
            raise ValueError(
                f"unknown fold method {self.method!r}; choose from {FOLD_METHODS}"
            )
        if self.count < 2:
            raise ValueError("cross-validation needs at least two folds")


@dataclass(frozen=True)
class RunSpec:
    """Configuration for a model run.

    ``drop_features`` and ``drop_containing`` match names before any prefix or suffix is applied.
    The stacked model has a feature for each prediction slot populated by at least
    ``min_slot_visitors`` train visitors; sparser slots could not fill a tree leaf.
    ``models_at_once`` caps the number of fold models fitted concurrently; concurrency is reduced
    if their rows would not fit in memory.

    ``model`` may be a key of ``REGRESSORS`` or the import path of any MLlib estimator, such as
    ``"shop.models:Ridge"``. These use ``model_params`` instead of ``trees``. Null features are
    imputed with ``missing_value``; the default is only suitable for tree models.

    ``train_on_bounces`` adds bounce-only test rows with target 0. They are used to train every
    model, unless ``bounce_folds`` names a fold method for holding them out as well.

    ``publish_trees`` also stores the nodes of the boosted trees as a table.
    """

    blocks: tuple[BlockSpec, ...]
    repair_places: bool = False
    drop_features: tuple[str, ...] = ()
    drop_containing: tuple[str, ...] = ()
    folds: FoldSettings = FoldSettings()
    trees: TreeSettings = TreeSettings()
    zero_bounces: bool = True
    min_slot_visitors: int = 100
    models_at_once: int = 5
    model: str = BOOSTED_TREES
    model_params: Mapping[str, Any] = field(default_factory=dict)
    missing_value: float = MISSING_SENTINEL
    train_on_bounces: bool = False
    bounce_folds: str | None = None
    publish_trees: bool = False

    def __post_init__(self) -> None:
        if (
            self.model not in (models := (BOOSTED_TREES, *REGRESSORS))
            and ":" not in self.model
        ):
            raise ValueError(
                f"unknown model {self.model!r}; give module:Class or one of {models}"
            )
        if self.publish_trees and self.model != BOOSTED_TREES:
            raise ValueError(f"publish_trees needs the model {BOOSTED_TREES}")
        if self.bounce_folds is not None:
            if "time" in (self.folds.method, FoldSettings(self.bounce_folds).method):
                raise ValueError(
                    "bounce_folds cannot be, or go with, time-ordered folds"
                )
            if not self.train_on_bounces:
                raise ValueError("bounce_folds needs train_on_bounces")
        if self.folds.method == "time" and any(
            b.name == "pair_target_means" for b in self.blocks
        ):
            raise ValueError(
                "pair_target_means would carry later revenue into time-ordered folds"
            )

    def regressor(self) -> Estimator | None:
        """Create the configured MLlib regressor, or return ``None`` for boosted trees."""
        if self.model == BOOSTED_TREES:
            return None
        estimator_cls = REGRESSORS.get(self.model) or resolve_name(self.model)
        seed_params = (
            {"seed": self.trees.seed} if hasattr(estimator_cls, "seed") else {}
        )
        return estimator_cls(**{**seed_params, **self.model_params})

    def without(self, block_name: str) -> "RunSpec":
        """Return a copy of this spec without the named block."""
        return replace(
            self,
            blocks=tuple(block for block in self.blocks if block.name != block_name),
        )

    def updated(self, overrides: Mapping[str, Any]) -> "RunSpec":
        """Return a copy with overrides from a JSON document; omitted settings are unchanged."""
        parsers = {
            "blocks": lambda blocks: tuple(
                BlockSpec(block) if isinstance(block, str) else BlockSpec(**block)
                for block in blocks
            ),
            "drop_features": tuple,
            "drop_containing": tuple,
            "folds": lambda settings: replace(self.folds, **settings),
            "trees": lambda settings: replace(self.trees, **settings),
        }
        return replace(
            self,
            **{
                name: parsers[name](value) if name in parsers else value
                for name, value in overrides.items()
            },
        )


SESSION_RUN = RunSpec(
    blocks=(
        BlockSpec("label_codes"),
        BlockSpec("basic"),
        BlockSpec("calendar_stats"),
        BlockSpec("past_activity"),
        BlockSpec("future_activity"),
        BlockSpec("visit_gaps"),
        BlockSpec("visit_numbers"),
        BlockSpec("pair_target_means"),
    ),
    repair_places=True,
    # Long-period calendar features would overfit the model to the training period.
    drop_features=(
        "date_month",
        "date_year",
        "date_weekofyear",
        "date_quarter",
        "date_dayofyear",
        "clock_delta",
        "clock_delta_wrapped",
        "hits_pageviews_ratio",
    ),
    drop_containing=("hits_pageviews_ratio_per_",),
)

# Skip target encoding to avoid leakage: the added rows would be encoded from all train folds.
AUGMENTED_RUN = replace(
    SESSION_RUN.without("pair_target_means"),
    folds=FoldSettings("stratified"),
    train_on_bounces=True,
    bounce_folds="size_balanced",
)

# Without target encoding, category effects are captured entirely by the tree splits.
CATEGORICAL_RUN = replace(SESSION_RUN.without("pair_target_means"), publish_trees=True)

VISITOR_RUN = RunSpec(
    blocks=(BlockSpec("basic"), BlockSpec("frequency"), BlockSpec("cyclic")),
    drop_containing=("hits_pageviews_ratio", "_local_"),
    folds=FoldSettings("shuffled"),
)
