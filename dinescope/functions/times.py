"""Timestamp expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dinescope.functions.numbers import integer_divide

MICROSECONDS_PER_DAY = 24 * 60 * 60 * 1_000_000


def utc_day(moment: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = F.unix_micros(moment)
    midnight = micros - F.pmod(micros, F.lit(MICROSECONDS_PER_DAY))
    return F.date_from_unix_date(
        integer_divide(midnight, MICROSECONDS_PER_DAY).cast("int")
    )


def is_over_a_day_apart(start_ts: Column | str, end_ts: Column | str) -> Column:
    """Return true if `end_ts` is more than 24 hours after `start_ts`."""
    return F.unix_micros(end_ts) - F.unix_micros(start_ts) > MICROSECONDS_PER_DAY
