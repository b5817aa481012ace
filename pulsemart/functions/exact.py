"""Exact decimal sums and rounding for measures that are stored as doubles.

Each double is interpreted as the shortest decimal that round-trips to it, and ties round away from
zero. Summing the doubles directly would make the last digit of a report depend on partitioning.

Spark decimals are several times slower than primitive types, so an *exact sum* is a struct of two
integer-valued fields. ``hundredths`` is a bigint. ``billionths`` is a double that accumulates the
residuals of values with more than two decimal places. It also holds digits beyond the ninth place
and values of 10**13 or more, both at double precision. A sum of hundredths beyond 2**63 raises an
overflow error.

Columns are passed by name.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

DECIMAL = "decimal(37, 18)"

_SUM_FIELDS = ("hundredths", "billionths")


def exact_sum(value: str) -> Column:
    """Aggregate a double column into an exact sum."""
    return F.expr(
        f"struct(sum({_hundredths_sql(value)}) AS hundredths, sum({_billionths_sql(value)}) AS billionths)"
    )


def merge_sums(total: str) -> Column:
    """Aggregate partial exact sums into a single exact sum."""
    return F.expr(
        f"struct(sum({total}.hundredths) AS hundredths, sum({total}.billionths) AS billionths)"
    )


def running_sum(total: str, window: WindowSpec) -> Column:
    """Sum a column of exact sums over a window."""
    return F.struct(
        *(F.sum(f"{total}.{field}").over(window).alias(field) for field in _SUM_FIELDS)
    )


def subtract_sums(total: str, other: str) -> Column:
    """Subtract one exact sum from another, treating null as 0."""
    field_exprs = (
        f"zeroifnull({total}.{x}) - zeroifnull({other}.{x}) AS {x}" for x in _SUM_FIELDS
    )
    return F.expr(f"struct({', '.join(field_exprs)})")


def rounded_sum(total: str) -> Column:
    """Round an exact sum to two decimal places."""
    return _round_parts(f"{total}.hundredths", f"({total}.billionths / 1e7)", places=2)


def rounded_mean(total: str, count: str) -> Column:
    """Divide an exact sum by a positive count and round to two decimal places."""
    quotient, remainder = _divmod_sql(f"{total}.hundredths", count)
    return _round_parts(
        quotient, f"(({remainder} + {total}.billionths / 1e7) / {count})", places=2
    )


def rounded_deviation(value: str, total: str, count: str) -> Column:
    """Return a value minus the unrounded mean ``total / count``, rounded to two decimal places."""
    quotient, remainder = _divmod_sql(f"{total}.hundredths", count)
    residual = f"({_billionths_sql(value)} * {count} - {total}.billionths) / 1e7"
    integer_part = f"({_hundredths_sql(value)} - {quotient})"
    return _round_parts(
        integer_part, f"(({residual} - {remainder}) / {count})", places=2
    )


def rounded_integer_ratio(numerator: str, denominator: str, places: int) -> Column:
    """Divide two integer columns and round the result. The denominator must be positive."""
    quotient, remainder = _divmod_sql(f"({numerator} * {10**places})", denominator)
    return _round_parts(quotient, f"({remainder} / {denominator})", places)


def rounded_ratio(total: str, other: str, times: int = 1) -> Column:
    """Return ``times * total / other`` for two exact sums, rounded to two decimal places.

    Returns null if ``other`` is 0. Falls back to double arithmetic at magnitudes of 10**15 or more,
    where a double cannot represent the second decimal place anyway.
    """
    approx_total, approx_other = (
        f"({x}.hundredths / 100 + {x}.billionths / 1e9)" for x in (total, other)
    )
    approx_ratio = f"try_divide({times} * {approx_total}, {approx_other})"
    numerator = f"({times} * {_decimal_sql(total)})"
    divisor = f"nullif({_decimal_sql(other)}, 0)"
    # Decimal division also rounds. Truncate the quotient to a multiple of 0.005 first to avoid
    # double rounding of values just below a tie.
    truncated = f"({numerator} - {numerator} % ({divisor} * 0.005))"
    in_range = f"greatest(abs({approx_total}), abs({approx_other}), abs({approx_ratio})) < 1e15"
    return F.expr(
        f"if({in_range}, double(round({truncated} / {divisor}, 2)), round({approx_ratio}, 2))"
    )


def _decimal_sql(total: str) -> str:
    return (
        f"({total}.hundredths * 0.01 + try_cast({total}.billionths / 1e9 AS {DECIMAL}))"
    )


def _hundredths_sql(value: str) -> str:
    return f"if(abs({value}) >= 1e13, 0, bigint(rint({value} * 100)))"


def _billionths_sql(value: str) -> str:
    residual = f"cast({value} AS {DECIMAL}) - bigint(rint({value} * 100)) * 0.01"
    return f"""CASE WHEN abs({value}) >= 1e13 THEN {value} * 1e9
                    WHEN rint({value} * 100) / 100 = {value} THEN 0
                    ELSE double(cast({residual} AS decimal(19, 18)) * 1000000000) END"""


def _divmod_sql(numerator: str, denominator: str) -> tuple[str, str]:
    """Return SQL expressions for the integer quotient and the remainder."""
    return f"({numerator} div {denominator})", f"({numerator} % {denominator})"


def _round_parts(integer_part: str, fraction: str, places: int) -> Column:
    """Round ``integer_part + fraction``, expressed in units of the last decimal place.

    Keeping the fraction separate preserves enough precision in a double to detect ties exactly.
    """
    is_tie = f"abs({fraction} - rint({fraction})) = 0.5D"
    away_from_zero = f"{fraction} + sign({integer_part} + {fraction}) / 2"
    return F.expr(
        f"({integer_part} + if({is_tie}, {away_from_zero}, rint({fraction}))) / {10**places}"
    )
