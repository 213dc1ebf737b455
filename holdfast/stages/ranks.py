"""Exact percentile ranks against the training distribution, including for unseen values."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from holdfast.functions import numeric, sql
from holdfast.operators.columns import aggregate, with_exprs
from holdfast.operators.lookups import fits_broadcast, join_lookup
from holdfast.operators.ordering import with_running_totals
from holdfast.operators.quantiles import value_counts
from holdfast.runtime import checkpoint
from holdfast.stages.base import EstimatorStage, TransformerStage

# Each column's distinct values are split into ranges of this size. Ranges grow as needed to stay within MAX_RANGES.
VALUES_PER_RANGE = 32
MAX_RANGES = 1 << 17
SUFFIX = "_percentile_rank"


@dataclass(eq=False)
class RankLookup(TransformerStage):
    """Add ``<column>_percentile_rank``: ``(below + (equal + 1) / 2) / n`` over the training values, capped at 1.

    Each row is assigned a range using the boundaries in ``cuts``, joined to that range's sorted values and
    cumulative counts in ``table``, and ranked by searching them. No aggregation is needed, so this works on both
    streaming and batch DataFrames, regardless of model size.
    """

    cuts: dict[str, list[float]]
    table: DataFrame
    is_small: bool
    longest_range: int

    def _transform(self, dataset: DataFrame) -> DataFrame:
        for column, boundaries in self.cuts.items():
            value = numeric.number(column)
            boundaries_expr = f"CAST(split('{','.join(map(repr, boundaries))}', ',') AS ARRAY<DOUBLE>)"
            range_index = (
                sql.search_sorted(value, boundaries_expr, len(boundaries))
                if boundaries
                else "0"
            )
            ranges_df = self.table.filter(f"column_name = {sql.literal(column)}").drop(
                "column_name"
            )
            keyed_df = with_exprs(
                dataset, {"_range": f"IF({value} IS NULL, NULL, {range_index})"}
            )
            joined_df = join_lookup(
                keyed_df, ranges_df, ["_range"], broadcast=self.is_small
            )
            indexed_df = with_exprs(
                joined_df,
                {"_place": sql.search_sorted(value, "_values", self.longest_range)},
            )
            count_below = f"get(_rows, _place - {sql.flag(f'get(_values, _place - 1) = {value}')})"
            rank = f"least(({count_below} + get(_rows, _place) + 1) / 2, _total_rows) / _total_rows"
            dataset = with_exprs(
                indexed_df, {column + SUFFIX: rank}, drop=["_place", *ranges_df.columns]
            )
        return dataset


@dataclass(eq=False)
class PercentileRanks(EstimatorStage):
    """Fit a ``RankLookup`` to the distribution of each column."""

    columns: Sequence[str]

    def _fit(self, dataset: DataFrame) -> RankLookup:
        columns = self.present(dataset, self.columns)
        measures = {"rows": "row_count", "levels": "1"}
        counts_df = with_running_totals(
            value_counts(dataset, columns), ["value"], measures, ["column_name"]
        )
        range_index = f"int((levels_so_far - 1) DIV greatest({VALUES_PER_RANGE}, ceil(levels_total / {MAX_RANGES})))"
        aggregations = {
            "_values": "sort_array(collect_list(value))",
            "_rows": "array(min(rows_so_far - row_count)) || sort_array(collect_list(rows_so_far))",
            "_total_rows": "max(rows_total)",
        }
        keyed_df = with_exprs(counts_df, {"_range": range_index})
        lookup_df = checkpoint(
            aggregate(keyed_df, ["column_name", "_range"], aggregations)
        )
        ranges = lookup_df.selectExpr(
            "column_name", "_values[0] AS first", "size(_values) AS length"
        ).collect()
        cuts = {
            column: sorted(row.first for row in ranges if row.column_name == column)[1:]
            for column in columns
        }
        return RankLookup(
            cuts,
            lookup_df,
            fits_broadcast(lookup_df),
            max((row.length for row in ranges), default=0),
        )
