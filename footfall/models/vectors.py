"""Assemble feature columns into arrays and vectors for model input."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    expr,
    lit,
    size,
)

from footfall.functions.sql import array_of, quoted

# Trees do not accept nulls. A sentinel below all real values lets a split isolate missing ones.
MISSING_SENTINEL = -1e30


@dataclass(frozen=True)
class FeatureLayout:
    """The order of features in a model's input, with ``categorical`` features first.

    The last ``slots`` features come from the array column ``slots``, which may have fewer elements.
    Null numeric values and empty slots are filled with ``missing``.
    """

    features: Sequence[str]
    categorical: Sequence[str] = ()
    slots: int = 0
    missing: float = MISSING_SENTINEL

    @property
    def names(self) -> list[str]:
        return list(dict.fromkeys([*self.categorical, *self.features]))

    def packed(self) -> list[Column]:
        """Pack features into ``codes`` and ``numbers`` arrays, without padding empty slots."""
        numeric_columns = self.names[
            len(self.categorical) : len(self.features) - self.slots
        ]
        numeric_exprs = [
            f"coalesce(DOUBLE({quoted(name)}), {float(self.missing)}D)"
            for name in numeric_columns
        ]
        numbers = expr(f"array({', '.join(numeric_exprs)})").cast("array<double>")
        if self.slots:
            numbers = concat(numbers, coalesce("slots", array()))
        codes = array_of(self.categorical, "BIGINT").cast("array<bigint>")
        return [codes.alias("codes"), numbers.alias("numbers")]

    def values(self, model_idx: int) -> Column:
        """Build one model's input array from ``numbers`` and the ``groups`` of ``LevelGroups``."""
        arrays = [col("numbers")]
        if self.categorical:
            group_exprs = [
                f"DOUBLE(groups[{i}][{model_idx}])"
                for i in range(len(self.categorical))
            ]
            arrays.insert(0, expr(f"array({', '.join(group_exprs)})"))
        if self.slots:
            num_empty_slots = (
                len(self.features) - len(self.categorical) - size("numbers")
            )
            arrays.append(array_repeat(lit(float(self.missing)), num_empty_slots))
        return concat(*arrays) if len(arrays) > 1 else arrays[0]


def as_vector(values: Column, num_features: int, arities: Sequence[int] = ()) -> Column:
    """Convert an array to an MLlib ``features`` vector.

    The leading elements are marked as nominal attributes with the cardinalities in ``arities``.
    """
    nominal_attrs = [{"idx": i, "num_vals": arity} for i, arity in enumerate(arities)]
    attributes = {
        "num_attrs": num_features,
        **({"attrs": {"nominal": nominal_attrs}} if nominal_attrs else {}),
    }
    return array_to_vector(values).alias("features", metadata={"ml_attr": attributes})
