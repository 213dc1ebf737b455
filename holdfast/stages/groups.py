"""Group-level aggregate features, such as mean spend per payment mode."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from holdfast.functions import sql
from holdfast.operators.columns import nan_to_null, with_exprs
from holdfast.operators.lookups import fits_broadcast, join_lookup
from holdfast.operators.quantiles import group_statistics
from holdfast.runtime import checkpoint
from holdfast.stages.base import EstimatorStage, TransformerStage


@dataclass(frozen=True)
class GroupFeature:
    """An aggregate of ``column`` grouped by ``group_by``. See ``group_statistics`` for supported functions."""

    name: str
    group_by: str
    column: str
    function: str = "mean"


@dataclass(eq=False)
class GroupLookup(TransformerStage):
    """Join fitted group statistics to the input. Null or unseen keys produce nulls.

    ``table`` holds the aggregates for all grouping keys. In each row, only that row's grouping key is non-null.
    """

    outputs: dict[str, list[str]]
    table: DataFrame | None
    is_small: bool

    def _transform(self, dataset: DataFrame) -> DataFrame:
        joined_df = dataset
        for key, output_columns in self.outputs.items():
            lookup_df = self.table.filter(f"{sql.name(key)} IS NOT NULL").select(
                *sql.names([key, *output_columns])
            )
            joined_df = join_lookup(
                joined_df.drop(*output_columns),
                lookup_df,
                [key],
                broadcast=self.is_small,
                keys_from=dataset,
            )
        return joined_df


@dataclass(eq=False)
class GroupStatistics(EstimatorStage):
    """Fit features defined by dicts of ``GroupFeature`` fields, aggregating all grouping keys in the same pass.

    The result is stored in a DataFrame, so high-cardinality keys such as customer ID are supported.
    """

    features: Sequence[dict]

    def _fit(self, dataset: DataFrame) -> GroupLookup:
        configured_features = [GroupFeature(**spec) for spec in self.features]
        features = [
            f
            for f in configured_features
            if self.has_columns(dataset, [f.group_by, f.column])
        ]
        outputs = {
            f.group_by: [g.name for g in features if g.group_by == f.group_by]
            for f in features
        }
        if not outputs:
            return GroupLookup({}, None, is_small=True)

        # Emulate grouping sets: replicate each row once per key, with the other keys set to null.
        keys = {f"_key{i}": key for i, key in enumerate(outputs)}
        exploded_df = with_exprs(
            nan_to_null(dataset),
            {"_set": f"explode({sql.literal_array(range(len(keys)))})"},
        )
        key_exprs = {
            alias: f"IF(_set = {i}, {sql.name(key)}, NULL)"
            for i, (alias, key) in enumerate(keys.items())
        }
        keyed_df = with_exprs(exploded_df, key_exprs).filter(
            " OR ".join(f"{alias} IS NOT NULL" for alias in keys)
        )
        stats_df = group_statistics(
            keyed_df, list(keys), {f.name: (f.function, f.column) for f in features}
        )
        lookup_df = checkpoint(stats_df.withColumnsRenamed(keys))
        return GroupLookup(outputs, lookup_df, fits_broadcast(lookup_df))
