"""Select and segment customers for campaigns using model scores and analyst-defined rules."""

import logging
import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from holdfast.functions import numeric, sql
from holdfast.operators.columns import with_exprs
from holdfast.operators.ordering import with_running_totals
from holdfast.runtime import collect_bounded, checkpoint

logger = logging.getLogger(__name__)

MAX_RULES = 10_000
# Relative rank error of the approximate quantile used to pre-filter customers well below the cutoff.
QUANTILE_RELATIVE_ERROR = 0.001

_COMPARISON = re.compile(
    r"\s*(\w+)\s*(<=|>=|==|!=|<|>)\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*"
)


def select_top_fraction(
    scored_df: DataFrame, score_column: str, id_column: str, fraction: float
) -> DataFrame:
    """Return the top ``ceil(fraction * n)`` rows by score, with a 1-based ``risk_rank``. Ties go to the lower id.

    Rows are pre-filtered using an approximate quantile with a guaranteed error bound, so only
    about ``fraction`` of the table is sorted. The result is exact.
    """
    scored_df = checkpoint(scored_df.filter(f"{sql.name(score_column)} IS NOT NULL"))
    row_count = scored_df.count()
    top_n = math.ceil(Fraction(str(fraction)) * row_count)
    cutoff_quantile = 1 - (top_n + 2) / max(row_count, 1) - 2 * QUANTILE_RELATIVE_ERROR
    if cutoff_quantile > 0:
        [min_score] = scored_df.approxQuantile(
            sql.name(score_column), [cutoff_quantile], QUANTILE_RELATIVE_ERROR
        )
        scored_df = scored_df.filter(
            f"{sql.name(score_column)} >= {sql.literal(min_score)}"
        )
    ranked_df = with_running_totals(
        scored_df, [f"-{sql.name(score_column)}", sql.name(id_column)], {"_rank": "1"}
    )
    return (
        ranked_df.withColumnRenamed("_rank_so_far", "risk_rank")
        .drop("_rank_total")
        .filter(f"risk_rank <= {top_n}")
    )


def assign_actions(
    customers_df: DataFrame, actions: Mapping[str, str], fallback: str
) -> DataFrame:
    """Return one row per customer and ``action`` whose SQL condition matches, using ``fallback`` if none does."""
    actions_expr = sql.array(
        f"IF({condition}, {sql.literal(action)}, NULL)"
        for action, condition in actions.items()
    )
    matched_df = with_exprs(
        customers_df, {"_actions": f"array_compact({actions_expr})"}
    )
    explode_expr = (
        f"explode(IF(size(_actions) = 0, array({sql.literal(fallback)}), _actions))"
    )
    return with_exprs(matched_df, {"action": explode_expr}, drop=["_actions"])


def segment_by_rules(
    customers_df: DataFrame, rules_df: DataFrame, allowed_columns: Sequence[str]
) -> DataFrame:
    """Return one row per customer and ``rule_set``, with the ``rule_id`` and ``segment`` of the first matching rule.

    ``rules_df`` has ``rule_id``, ``rule_set``, ``priority`` (lowest first), ``segment`` and ``rule_text``,
    which holds column-to-number comparisons joined by ``and``. A rule set is skipped with a warning if
    any of its rules uses other syntax or references a column outside ``allowed_columns``.
    """
    rule_sets = defaultdict(list)
    for rule in sorted(
        collect_bounded(rules_df, MAX_RULES, "segment rules"),
        key=lambda r: (r.priority, r.rule_id),
    ):
        rule_sets[rule.rule_set].append(rule)

    segment_exprs = []
    for rule_set, rules in sorted(rule_sets.items()):
        try:
            conditions = [
                _rule_to_sql(rule.rule_text, allowed_columns) for rule in rules
            ]
        except ValueError as exc:
            logger.warning("Skipping rule set %r: %s", rule_set, exc)
            continue
        results = [
            f"struct({sql.literal(rule_set)}, {rule.rule_id}L, {sql.literal(rule.segment)})"
            for rule in rules
        ]
        default_result = f"struct({sql.literal(rule_set)}, bigint(NULL), string(NULL))"
        segment_exprs.append(
            sql.case_when(list(zip(conditions, results, strict=True)), default_result)
        )
    result_type = "ARRAY<STRUCT<rule_set: STRING, rule_id: BIGINT, segment: STRING>>"
    return customers_df.selectExpr(
        "*", f"inline(CAST({sql.array(segment_exprs)} AS {result_type}))"
    )


def _rule_to_sql(rule_text: str, allowed_columns: Sequence[str]) -> str:
    """Convert a rule to SQL. Rules come from a table, so only simple comparisons are allowed, to prevent injection."""
    predicates = []
    for term in rule_text.split(" and "):
        match = _COMPARISON.fullmatch(term)
        if match is None or match[1] not in allowed_columns:
            raise ValueError(f"{term!r} does not compare a known column with a number")
        predicates.append(
            f"{numeric.number(match[1])} {match[2]} {sql.literal(float(match[3]))}"
        )
    return " AND ".join(predicates)
