"""Feature blocks: groups of features that are built, validated and stored independently."""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from pkgutil import resolve_name

from pyspark.sql import DataFrame

from footfall.functions.measures import is_train
from footfall.functions.sql import quoted
from footfall.operators.columns import find_duplicate_columns, prune_names
from footfall.plans.spec import BlockSpec, RunSpec
from footfall.runtime import map_concurrently
from footfall.sources.bucketing import Bucketing
from footfall.sources.inputs import Inputs, Table, compute_fingerprint
from footfall.sources.versions import make_unique_key_check
from footfall.sources.workspace import Workspace


@dataclass(frozen=True)
class FeatureBlock:
    """A feature group whose ``build`` maps the named ``inputs`` to key and feature columns.

    Features in a ``categorical`` block are unordered integer codes. ``omit_duplicates`` excludes a
    feature from models if it equals an earlier one in the block on all train rows. ``from_own_rows``
    means a key's features depend only on that key's rows, so they stay valid until those change.
    """

    build: Callable[..., DataFrame]
    inputs: tuple[str, ...] = ("sessions",)
    categorical: bool = False
    omit_duplicates: bool = False
    from_own_rows: bool = False


def assemble_blocks(
    workspace: Workspace,
    grain: str,
    spine: Table,
    join_key: Sequence[str],
    registry: Mapping[str, FeatureBlock],
    inputs: Inputs,
    spec: RunSpec,
) -> Table:
    """Build the spec's missing blocks concurrently and join their selected features to ``spine``.

    Blocks share the spine's bucketing, so any subset can be joined without a shuffle. A block is
    published only if it has exactly one row per spine row. The result's ``notes``, also written as
    a report, list the model ``features``, the ``categorical`` subset, the excluded ``duplicates``
    and the columns of all ``blocks``.
    """
    import_paths = {
        block_spec.name: block_spec.source
        for block_spec in spec.blocks
        if block_spec.source
    }
    registry = {
        **registry,
        **{name: resolve_name(path) for name, path in import_paths.items()},
    }
    if unknown := [
        block_spec.name for block_spec in spec.blocks if block_spec.name not in registry
    ]:
        raise ValueError(
            f"unknown {grain} feature blocks {unknown}; choose from {list(registry)}"
        )
    row_count = spine.frame.count()
    bucketing = spine.bucketing or Bucketing.for_rows(join_key, row_count)
    check = make_unique_key_check(join_key, row_count)

    def materialize_block(name: str) -> tuple[Table, list[str], dict[str, str]]:
        block = registry[name]
        sources = [inputs[source] for source in block.inputs]
        stage = f"features/{grain}/{name}"
        import_path = import_paths.get(name)
        table = workspace.stage(
            stage,
            block.build,
            sources,
            settings=import_path,
            bucketing=bucketing,
            check=check,
        )
        selected = prune_names(
            table.frame.drop(*join_key).columns,
            spec.drop_features,
            spec.drop_containing,
        )
        if not block.omit_duplicates:
            return table, selected, {}
        return (
            table,
            selected,
            find_duplicate_columns(table.frame.filter(is_train()), selected, join_key),
        )

    block_names = list(dict.fromkeys(block_spec.name for block_spec in spec.blocks))
    materialized = dict(
        zip(
            block_names,
            map_concurrently(workspace.spark, materialize_block, block_names),
            strict=True,
        )
    )

    metadata = {"features": [], "categorical": [], "duplicates": [], "blocks": {}}
    block_dfs = []
    for block_spec in spec.blocks:
        table, selected, duplicates = materialized[block_spec.name]
        if block_spec.only:
            if missing := [
                feature for feature in block_spec.only if feature not in selected
            ]:
                raise ValueError(f"block {block_spec.name} does not offer {missing}")
            selected = list(block_spec.only)
            duplicates = {
                name: original
                for name, original in duplicates.items()
                if name in selected and original in selected
            }
        model_features = [
            block_spec.renamed(feature)
            for feature in selected
            if feature not in duplicates
        ]
        metadata["features"] += model_features
        metadata["categorical"] += (
            model_features if registry[block_spec.name].categorical else []
        )
        metadata["duplicates"] += map(block_spec.renamed, duplicates)
        metadata["blocks"].setdefault(block_spec.name, []).extend(
            map(block_spec.renamed, selected)
        )
        block_dfs.append(_rename_features(table.frame, join_key, selected, block_spec))
    column_counts = Counter(
        [*spine.frame.columns, *metadata["features"], *metadata["duplicates"]]
    )
    if collisions := [name for name, count in column_counts.items() if count > 1]:
        raise ValueError(
            f"features {collisions} occur twice; give their block a prefix or suffix"
        )

    # Each join copies the accumulated columns, so join the widest blocks last. Use sort-merge joins
    # instead of broadcasting: a block that is small on disk can be many times larger in memory.
    matrix = spine.frame
    for block_df in sorted(block_dfs, key=lambda df: len(df.columns)):
        matrix = matrix.join(block_df.hint("merge"), list(join_key), "left")
    workspace.write_report(f"{grain}_features", metadata)
    fingerprint = compute_fingerprint(
        spine.fingerprint,
        [
            (asdict(block_spec), materialized[block_spec.name][0].fingerprint)
            for block_spec in spec.blocks
        ],
        metadata,
    )
    return Table(matrix, fingerprint, metadata)


def _rename_features(
    block_df: DataFrame,
    join_key: Sequence[str],
    features: Sequence[str],
    block_spec: BlockSpec,
) -> DataFrame:
    return block_df.selectExpr(
        *join_key,
        *[f"{quoted(name)} AS {quoted(block_spec.renamed(name))}" for name in features],
    )
