"""Numeric expressions that treat NaN as missing and handle division by zero regardless of ANSI mode."""

from collections.abc import Iterable

from holdfast.functions import sql


def number(column: str) -> str:
    """Cast a column to double, replacing NaN with null."""
    return f"nanvl(double({sql.name(column)}), NULL)"


def double_array(columns: Iterable[str]) -> str:
    """Combine columns into an array of doubles."""
    return f"CAST({sql.array(number(column) for column in columns)} AS ARRAY<DOUBLE>)"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF(abs({value}) < double('inf'), {value}, NULL)"


def ratio(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning 0 if the denominator is 0 or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def clip(value: str, lower: float | None, upper: float | None) -> str:
    """Clip a value to the given bounds. Nulls are preserved, and a bound of ``None`` is ignored."""
    lower_sql = sql.literal(lower)
    upper_sql = sql.literal(upper)
    return sql.case_when(
        [(f"{value} < {lower_sql}", lower_sql), (f"{value} > {upper_sql}", upper_sql)],
        value,
    )


def sigmoid(margin: str) -> str:
    """Convert log-odds to a probability."""
    return f"(1D / (1D + exp(-({margin}))))"


def equal_width_bin(value: str, low: str, high: str, num_bins: int) -> str:
    """Return the zero-based bin index. ``high`` falls in the last bin, and a zero-width range maps to bin 0."""
    bin_index = f"floor({ratio(f'({value} - {low}) * {num_bins}', f'{high} - {low}')})"
    return f"IF({value} IS NULL, NULL, int(least({bin_index}, {num_bins - 1})))"


def stddev(value: str, *, sample: bool) -> str:
    """Build a standard deviation aggregate that is exactly 0 for constant input despite rounding error."""
    function = "stddev_samp" if sample else "stddev_pop"
    return f"({function}({value}) * IF(min({value}) < max({value}), 1D, 0D))"


def pearson(first: str, second: str) -> str:
    """Build a Pearson correlation aggregate over pairwise-complete rows; null if either value is constant there."""
    x = f"IF({second} IS NULL, NULL, {first})"
    y = f"IF({first} IS NULL, NULL, {second})"
    stddev_product = f"{stddev(x, sample=False)} * {stddev(y, sample=False)}"
    return clip(f"try_divide(covar_pop({x}, {y}), {stddev_product})", -1.0, 1.0)
