"""Numeric parsing for the feed's string fields. Malformed input returns null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when
from pyspark.sql.types import DecimalType

_DIGITS = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_PLAIN = rf"^ *+{_DIGITS} *+\z"
_SCIENTIFIC = rf"^ *+{_DIGITS}[eE][+-]?[0-9]++ *+\z"
_INTEGER = r"^ *+[+-]?[0-9]++ *+\z"


def parse_decimal(text: Column, target_type: DecimalType) -> Column:
    """Parse ``text`` as ``target_type``, rounding half away from zero. Return null on invalid input or overflow.

    Accepts ASCII digits with an optional sign, decimal point, exponent and surrounding spaces.
    Scientific notation is range-checked as a double first, because casting ``1e-2000000000`` to decimal raises.
    """
    value = text.try_cast(target_type)
    magnitude = F.abs(text.try_cast("double"))
    scientific_value = when(magnitude < 1e-40, lit(0).cast(target_type)).when(
        magnitude < 1e40, value
    )
    return when(text.rlike(_PLAIN), value).when(
        text.rlike(_SCIENTIFIC), scientific_value
    )


def parse_int(text: Column) -> Column:
    """Parse ``text`` as a 32-bit integer. Return null if it has a decimal point or an exponent, or overflows."""
    return when(text.rlike(_INTEGER), text.try_cast("int"))
