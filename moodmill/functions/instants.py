"""Timestamp arithmetic on epoch microseconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400

# An ISO-8601 calendar date and time with a UTC offset, in extended or basic format.
ZONED_ISO_8601 = (
    r"\A(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?"
    r"(Z|[+-]\d\d(?::?\d\d)?)\z"
)
# The common extended format, which Spark can cast without normalization.
CASTABLE_ISO_8601 = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"


def floor_divide(number: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function(
        "div", number - F.pmod(number, F.lit(divisor)), F.lit(divisor)
    )


def epoch_period_index(ts: Column, seconds: int) -> Column:
    """Return the index of the epoch-aligned period of length ``seconds`` containing ``ts``."""
    return floor_divide(F.unix_micros(ts), seconds * MICROS_PER_SECOND)


def period_start(ts: Column, seconds: int) -> Column:
    """Truncate ``ts`` to the start of its epoch-aligned period of length ``seconds``."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(seconds * MICROS_PER_SECOND))
    )


def hour_start(ts: str = "ts") -> Column:
    """Truncate the named timestamp column to the UTC hour, aliased as ``hour_start``."""
    return period_start(F.col(ts), HOUR).alias("hour_start")


def utc_day(ts: Column) -> Column:
    """Return the UTC date of ``ts``."""
    return F.date_from_unix_date(epoch_period_index(ts, DAY).cast("int"))


def _normalize_iso_8601(text: Column) -> Column:
    """Add any missing separators, seconds and fractional seconds to a zoned ISO-8601 string."""
    # The escaped 0 is a literal digit, which keeps the fraction from being empty.
    extended = F.regexp_replace(text, ZONED_ISO_8601, r"$1-$2-$3T$4:$5:$6.$7\0$8")
    return F.replace(extended, F.lit(":."), F.lit(":00."))


def parse_zoned_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, returning null if it is invalid or has no UTC offset."""
    castable = F.when(text.rlike(CASTABLE_ISO_8601), text)
    return castable.when(
        text.rlike(ZONED_ISO_8601), _normalize_iso_8601(text)
    ).try_cast("timestamp")
