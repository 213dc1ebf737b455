"""Categorical feature encoders. Levels are compared exactly and sorted by code point."""

import re
import unicodedata
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Row

from holdfast.functions import sql
from holdfast.operators.columns import (
    aggregate,
    over,
    summarise,
    with_exprs,
    with_many_exprs,
)
from holdfast.operators.lookups import fits_broadcast, join_lookup
from holdfast.operators.quantiles import level_counts
from holdfast.runtime import collect_bounded, checkpoint
from holdfast.stages.base import EstimatorStage, TransformerStage

# Every level becomes a column, so a vocabulary has to fit in a schema.
MAX_LEVELS = 50_000
OTHER_LEVEL_NAME = "other"
# Inline up to this many rates as SQL literals to avoid a broadcast join per column in every job.
MAX_INLINE_RATES = 100

_UNSAFE_NAME_CHARS = re.compile(r"[`$\x00-\x1f]")


@dataclass(frozen=True)
class Vocabulary:
    """A column's known levels and its ``dummy column: level`` mapping, where ``None`` is the "other" bucket."""

    levels: list[str]
    dummies: dict[str, str | None]

    def is_pooled(self, column: str) -> str:
        """Return a SQL predicate that matches non-null, out-of-vocabulary values."""
        return f"{sql.name(column)} IS NOT NULL AND NOT {sql.is_in(f'string({sql.name(column)})', self.levels)}"


@dataclass(eq=False)
class DummyEncoder(TransformerStage):
    """Replace each column with 0/1 dummies. Nulls are all zeros, as are unseen levels with no "other" bucket."""

    vocabularies: dict[str, Vocabulary]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        exprs = {}
        for column, vocabulary in self.vocabularies.items():
            value_expr = f"string({sql.name(column)})"
            is_other = vocabulary.is_pooled(column)
            for dummy, level in vocabulary.dummies.items():
                exprs[dummy] = sql.flag(
                    is_other
                    if level is None
                    else f"{value_expr} = {sql.literal(level)}"
                )
        return with_many_exprs(dataset, exprs, drop=self.vocabularies)

    def terms(self) -> dict[str, str]:
        """Map each dummy column to its exact ``<column>_<level>`` name, before sanitization and deduplication."""
        return {
            dummy: f"{column}_{OTHER_LEVEL_NAME if level is None else level}"
            for column, vocabulary in self.vocabularies.items()
            for dummy, level in vocabulary.dummies.items()
        }


@dataclass(eq=False)
class IndexEncoder(TransformerStage):
    """A compact form of ``DummyEncoder``: ``<column>_slot`` is the index of the active dummy, or null if none."""

    vocabularies: dict[str, Vocabulary]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        exprs = {}
        for column, vocabulary in self.vocabularies.items():
            levels = [
                level for level in vocabulary.dummies.values() if level is not None
            ]
            index_expr = f"nullif(int(array_position({sql.literal_array(levels)}, string({sql.name(column)}))), 0) - 1"
            other_case = (
                [(vocabulary.is_pooled(column), str(len(levels)))]
                if None in vocabulary.dummies.values()
                else []
            )
            exprs[f"{column}_slot"] = sql.case_when(other_case, index_expr)
        return with_exprs(dataset, exprs, drop=self.vocabularies)


@dataclass(eq=False)
class OneHot(EstimatorStage):
    """Fit a one-hot encoder whose dummy columns are named ``<column>_<level>``.

    A column with more than ``max_categories`` levels keeps the most frequent (ties go to the smallest) and
    uses its last category as an "other" bucket for the rest. ``drop_first`` omits the first category.
    """

    columns: Sequence[str]
    drop_first: bool = False
    max_categories: int | None = None

    def _fit(self, dataset: DataFrame) -> DummyEncoder:
        columns = self.present(dataset, self.columns)
        limit = self.max_categories
        top_levels = _collect_top_levels(
            level_counts(dataset, columns), columns, limit and limit + 1
        )
        name_allocator = _ColumnNameAllocator(dataset.columns)
        vocabularies = {}
        for column in columns:
            exceeds_limit = limit is not None and len(top_levels[column]) > limit
            levels = sorted(
                row.value
                for row in top_levels[column][: limit - 1 if exceeds_limit else None]
            )
            categories = ([*levels, None] if exceeds_limit else levels)[
                int(self.drop_first) :
            ]
            dummies = {
                name_allocator.claim(
                    f"{column}_{OTHER_LEVEL_NAME if c is None else c}"
                ): c
                for c in categories
            }
            vocabularies[column] = Vocabulary(levels, dummies)
        return DummyEncoder(vocabularies)


@dataclass(eq=False)
class TargetEncoderModel(TransformerStage):
    """Replace each level with its ``rate`` from the lookup table, using ``default`` for nulls and unseen levels."""

    columns: list[str]
    table: DataFrame
    is_small: bool
    default: float

    @cached_property
    def _formulas(self) -> dict[str, str] | None:
        """Inline SQL for each column's rate, or ``None`` if there are too many levels or one is invalid UTF-8."""
        if not self.is_small:
            return None
        rates = self.table.selectExpr(
            "column_name", "try_validate_utf8(value)", "rate"
        ).take(MAX_INLINE_RATES + 1)
        if len(rates) > MAX_INLINE_RATES or any(None in tuple(row) for row in rates):
            return None
        cases = {column: [] for column in self.columns}
        for column, level, rate in sorted(
            row for row in rates if row.column_name in cases
        ):
            cases[column].append(
                (
                    f"string({sql.name(column)}) = {sql.literal(level)}",
                    sql.literal(rate),
                )
            )
        return {
            column: sql.case_when(branches, sql.literal(self.default))
            for column, branches in cases.items()
        }

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self.columns and self._formulas:
            return with_many_exprs(dataset, self._formulas)
        for column in self.columns:
            rates_df = self.table.filter(f"column_name = {sql.literal(column)}")
            rates_df = rates_df.selectExpr("value AS _level", "rate AS _rate")
            keyed_df = with_exprs(dataset, {"_level": f"string({sql.name(column)})"})
            joined_df = join_lookup(
                keyed_df, rates_df, ["_level"], broadcast=self.is_small
            )
            dataset = with_exprs(
                joined_df,
                {column: f"coalesce(_rate, {sql.literal(self.default)})"},
                rates_df.columns,
            )
        return dataset


@dataclass(eq=False)
class TargetEncoder(EstimatorStage):
    """Encode each level as its positive rate. Rates are stored in a DataFrame, so cardinality is not limited.

    Trees can then split on one ordered column instead of many dummies, making training several times
    cheaper. Rates are shrunk toward the global rate, which has the weight of ``smoothing`` extra rows.
    """

    columns: Sequence[str]
    label: str
    smoothing: float = 20.0

    def _fit(self, dataset: DataFrame) -> TargetEncoderModel:
        columns = self.present(dataset, self.columns)
        label = sql.name(self.label)
        [global_rate] = summarise(dataset, {"rate": [f"coalesce(avg({label}), 0D)"]})[
            "rate"
        ]
        positives_expr = (
            f"sum(row_count * {label}) + {sql.literal(self.smoothing * global_rate)}"
        )
        rate_expr = f"({positives_expr}) / (sum(row_count) + {sql.literal(float(self.smoothing))})"
        class_counts_df = level_counts(
            dataset.filter(f"{label} IS NOT NULL"), columns, [self.label]
        )
        rates_df = checkpoint(
            aggregate(class_counts_df, ["column_name", "value"], {"rate": rate_expr})
        )
        return TargetEncoderModel(
            columns, rates_df, fits_broadcast(rates_df), global_rate
        )


def _collect_top_levels(
    counts: DataFrame, columns: Sequence[str], limit: int | None
) -> dict[str, list[Row]]:
    """Collect each column's level counts by descending frequency, keeping only the top ``limit`` if set."""
    if limit:
        # Spark applies the row_number limit within each partition before the shuffle.
        rank_expr = f"row_number() {over(['column_name'], ['row_count DESC', 'value'])}"
        counts = with_exprs(counts, {"place": rank_expr}).filter(f"place <= {limit}")
    rows = collect_bounded(
        counts, MAX_LEVELS, "levels to encode; set max_categories to pool the rare ones"
    )
    rows.sort(key=lambda row: (-row.row_count, row.value))
    return {
        column: [row for row in rows if row.column_name == column] for column in columns
    }


class _ColumnNameAllocator:
    """Allocate column names that are unique ignoring case, surrounding whitespace and accents.

    Spark resolves column names case-insensitively, so dummies named ``Card`` and ``card`` would collide.
    """

    def __init__(self, existing_names: Iterable[str]):
        self._taken = {self._folded(name) for name in existing_names}

    def claim(self, preferred_name: str) -> str:
        name = base_name = _UNSAFE_NAME_CHARS.sub("_", preferred_name)
        suffix = 1
        while self._folded(name) in self._taken:
            suffix += 1
            name = f"{base_name}#{suffix}"
        self._taken.add(self._folded(name))
        return name

    @staticmethod
    def _folded(name: str) -> str:
        base_chars = (
            c
            for c in unicodedata.normalize("NFKD", name)
            if not unicodedata.combining(c)
        )
        return "".join(base_chars).upper().casefold().strip()
