"""Builders for identifiers, literals and general-purpose expressions as Spark SQL strings.

Wide tables need hundreds of expressions. Passing each to Spark as a string takes a single JVM call,
whereas the ``Column`` API takes several per operator.
"""

import math
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN_TEXT = re.compile(r"[A-Za-z0-9 _.,&+-]*")


def name(column: str) -> str:
    """Quote a column name so that spaces, dots and backticks are treated literally."""
    return "`" + column.replace("`", "``") + "`"


def names(columns: Iterable[str]) -> list[str]:
    """Quote each column name."""
    return [name(column) for column in columns]


def literal(value: object) -> str:
    """Convert a Python value to a SQL literal. Strings with special characters are hex-encoded to prevent injection."""
    if value is None:
        return "NULL"
    if isinstance(value, bool | int):
        return f"({value})"
    if isinstance(value, float):
        return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, str):
        return (
            f"'{value}'"
            if _PLAIN_TEXT.fullmatch(value)
            else f"string(X'{value.encode().hex()}')"
        )
    raise TypeError(f"Cannot write a {type(value).__name__} as a SQL constant.")


def array(elements: Iterable[str]) -> str:
    """Build an array from expressions."""
    return f"array({', '.join(elements)})"


def literal_array(values: Iterable[object]) -> str:
    """Build an array of literals."""
    return array(literal(value) for value in values)


def struct(fields: Mapping[str, str]) -> str:
    """Build a struct from named expressions."""
    return f"named_struct({', '.join(f'{literal(key)}, {value}' for key, value in fields.items())})"


def rows(records: Iterable[Mapping[str, str]]) -> str:
    """Build an ``inline`` generator that expands each input row into one row per record."""
    return f"inline({array(struct(record) for record in records)})"


def aliased(exprs: Mapping[str, str]) -> list[str]:
    """Convert named expressions to aliased SQL strings for ``selectExpr``."""
    return [f"{expr} AS {name(column)}" for column, expr in exprs.items()]


def columns(exprs: Mapping[str, str]) -> list[Column]:
    """Convert named expressions to aliased ``Column`` objects for ``agg``."""
    return [F.expr(expr) for expr in aliased(exprs)]


def case_when(branches: Sequence[tuple[str, str]], default: str = "NULL") -> str:
    """Build a ``CASE WHEN`` expression from ordered ``(condition, result)`` pairs."""
    if not branches:
        return default
    return f"CASE {' '.join(f'WHEN {condition} THEN {result}' for condition, result in branches)} ELSE {default} END"


def flag(condition: str) -> str:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return f"IF({condition}, 1, 0)"


def count_true(conditions: Iterable[str]) -> str:
    """Count the true conditions. Accepts any number of conditions, but none may evaluate to null."""
    return without_whole_stage_codegen(
        f"size(array_remove({array(['false', *conditions])}, false))"
    )


def is_in(value: str, options: Iterable[object]) -> str:
    """Build an ``IN`` predicate over literals, or ``false`` if ``options`` is empty."""
    in_list = ", ".join(literal(option) for option in options)
    return f"({value} IN ({in_list}))" if in_list else "false"


def without_whole_stage_codegen(expr: str) -> str:
    """Wrap an expression in a no-op that excludes its projection from whole-stage code generation.

    Whole-stage codegen puts all of a projection's expressions in one method, and the JVM does not JIT-compile
    methods larger than 8 kB. A projection containing a lambda is split into many small methods instead, which
    runs about ten times faster when there are hundreds of operations.
    """
    return f"IF(forall(array(0), _any -> true), {expr}, NULL)"


def search_sorted(value: str, sorted_array: str, length: int) -> str:
    """Count the elements ``<= value`` in an ascending array of size ``length`` using binary search."""
    steps = literal_array(
        1 << bit for bit in reversed(range(max(length, 1).bit_length()))
    )
    next_index = f"IF(get({sorted_array}, _found + _step - 1) <= {value}, _found + _step, _found)"
    return f"aggregate({steps}, 0, (_found, _step) -> {next_index})"
