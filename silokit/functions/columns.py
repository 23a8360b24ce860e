"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from JVM-side functions, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from silokit import config as C

# A plain ASCII decimal number: optional sign, digits with an optional point (or a point and
# digits), optional exponent. Anything else (nan, ERR, full-width digits, junk) is not a number.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

FULL_INSTANT = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?"
                r"(Z|[+-][0-9]{2}:[0-9]{2})?$")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL: in Spark ``NaN > 90`` is true, so NaN must never reach a rule."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def strip(c: str | Column) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def plain_decimal(c: str | Column) -> Column:
    """Text to double when, once stripped, it is a plain ASCII decimal number; else NULL."""
    s = strip(c)
    return F.when(s.rlike(PLAIN_DECIMAL), s.try_cast("double"))


def integer_part(c: str | Column) -> Column:
    """Integer part (toward zero) of a double; NULL when it does not fit an int."""
    x = col(c)
    return F.when(F.abs(x) < 2147483648.0, x.cast("int"))


def iso_instant(c: str | Column) -> Column:
    """ISO-8601 text of a full date and time to a timestamp; NULL if unreadable.

    The offset (``Z`` or ``+05:30``) is honoured; text without one is in UTC.
    """
    x = col(c)
    return F.when(x.rlike(FULL_INSTANT), F.when(x.rlike(r"(Z|[+-][0-9]{2}:[0-9]{2})$"), x)
                  .otherwise(F.concat(x, F.lit("Z"))).try_cast("timestamp"))


def two_decimals(c: str | Column) -> Column:
    """Text with exactly two decimals, half away from zero; empty for NULL."""
    x = col(c)
    # format_string renders NULL as text, so NULL is handled before formatting
    return F.when(x.isNull(), F.lit("")).otherwise(F.format_string("%.2f", F.round(x, 2)))


def whole_number(c: str | Column) -> Column:
    """Text of a whole number without a decimal point; empty for NULL."""
    x = col(c)
    return F.coalesce(F.round(x).cast("long").cast("string"), F.lit(""))


def fan_on(held_humidity: str | Column, gas: str | Column,
           humidity_limit: float = C.FAN_HUMIDITY, gas_limit: float = C.GAS_ALARM) -> Column:
    """Firmware fan rule: held humidity above 50 or gas above 90 (a NULL never triggers)."""
    return F.coalesce(col(held_humidity) > humidity_limit, F.lit(False)) | F.coalesce(
        col(gas) > gas_limit, F.lit(False))


def alert_status(held_humidity: str | Column, gas: str | Column, motion: str | Column,
                 humidity_limit: float = C.ALERT_HUMIDITY, gas_limit: float = C.GAS_ALARM) -> Column:
    """Firmware alarm status; the first rule that holds wins."""
    return (F.when(col(gas) > gas_limit, C.SPOILAGE)
            .when(col(held_humidity) > humidity_limit, C.HIGH_HUMIDITY)
            .when(col(motion) == 1, C.INTRUDER)
            .otherwise(C.SAFE))


def notice(status: str | Column) -> Column:
    """Notification class of a status; NULL for SAFE."""
    s = col(status)
    return (F.when(s == C.SPOILAGE, C.NOTICE[C.SPOILAGE])
            .when(s == C.HIGH_HUMIDITY, C.NOTICE[C.HIGH_HUMIDITY])
            .when(s == C.INTRUDER, C.NOTICE[C.INTRUDER]))


def alarm(status: str | Column) -> Column:
    """Buzzer pattern of a status."""
    s = col(status)
    return (F.when(s == C.SPOILAGE, C.ALARM[C.SPOILAGE])
            .when(s == C.HIGH_HUMIDITY, C.ALARM[C.HIGH_HUMIDITY])
            .when(s == C.INTRUDER, C.ALARM[C.INTRUDER])
            .otherwise(C.ALARM[C.SAFE]))


def round_half_up(c: str | Column, digits: int) -> Column:
    """Round half away from zero."""
    return F.round(col(c), digits)


def upload_payload(temperature, humidity, gas, motion) -> Column:
    """The device's outbound update record, without any key."""
    return F.concat(F.lit("&field1="), two_decimals(temperature),
                    F.lit("&field2="), two_decimals(humidity),
                    F.lit("&field3="), whole_number(gas),
                    F.lit("&field4="), whole_number(motion))
