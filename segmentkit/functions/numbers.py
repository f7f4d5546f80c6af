"""SQL expressions for strict numeric validation and parsing.

A plain cast is too permissive for supplier data: it parses the codes `1D` and `2F` as numbers and
accepts `NaN` and `Infinity`. These expressions accept only decimal notation, never raise, and behave
the same whether ANSI mode is on or off.
"""

from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, StringType

# Both patterns allow a sign and surrounding spaces; the second also allows a fraction and exponent.
INTEGER_PATTERN = r"^ *+[+-]?[0-9]++ *+\z"
DECIMAL_PATTERN = (
    r"^ *+[+-]?(?:[0-9]++[.]?[0-9]*+|[.][0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def is_floating(data_type: DataType) -> bool:
    """Return whether the type is floating-point, and so can hold NaN or infinity."""
    return isinstance(data_type, (FloatType, DoubleType))


def _matches(text: str, pattern: str) -> str:
    # Every numeric string sorts before ':', so the comparison short-circuits the regex for letter codes.
    return f"({text} < ':' AND {text} RLIKE r'{pattern}')"


def is_integer_string(text: str) -> str:
    """Return SQL that checks whether a string consists of digits with an optional sign."""
    return _matches(text, INTEGER_PATTERN)


def is_decimal_string(text: str) -> str:
    """Return SQL that checks whether a string is a decimal number with an optional sign and exponent."""
    return _matches(text, DECIMAL_PATTERN)


def parse_integer(text: str, type_name: str = "int") -> str:
    """Return SQL that parses a string as the given integer type, or null if it is invalid or overflows."""
    return f"if({is_integer_string(text)}, try_cast({text} AS {type_name}), NULL)"


def parse_decimal(text: str) -> str:
    """Return SQL that parses a string as a double, or null if it is not a valid decimal number."""
    return f"if({is_decimal_string(text)}, try_cast({text} AS double), NULL)"


def _is_finite(expr: str) -> str:
    # Spark orders NaN above infinity, so this one comparison excludes both.
    return f"abs({expr}) < double('Infinity')"


def to_finite_double(expr: str, data_type: DataType) -> str:
    """Return SQL that casts a finite number or numeric string to a double, and anything else to null."""
    if isinstance(data_type, StringType):
        cast_expr = f"try_cast({expr} AS double)"
        return f"if({is_decimal_string(expr)} AND {_is_finite(cast_expr)}, {cast_expr}, NULL)"
    if is_floating(data_type):
        return f"if({_is_finite(expr)}, double({expr}), NULL)"
    return f"double({expr})" if isinstance(data_type, NumericType) else "double(NULL)"


def is_missing(expr: str, data_type: DataType) -> str:
    """Return SQL that checks whether a value is null or NaN."""
    return (
        f"({expr} IS NULL OR isnan({expr}))"
        if is_floating(data_type)
        else f"{expr} IS NULL"
    )
