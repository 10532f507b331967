"""Day-of-month bitmasks, where bit d-1 represents day d.

Bitmasks turn streak detection and gap filling into row-local arithmetic, whereas a window over the
panel would have to shuffle and sort 31 rows per SKU.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    bitwise_not,
    call_function,
    coalesce,
    length,
    lit,
    sequence,
    split,
    when,
)

PANEL_DAYS = 31


def all_days() -> Column:
    """Return an array of the panel days, 1 to 31."""
    return sequence(lit(1), lit(PANEL_DAYS))


def single_day_mask(day: Column) -> Column:
    """Return a bitmask with only `day` set."""
    return call_function("shiftleft", lit(1).cast("long"), day - 1)


def day_mask_through(day: Column) -> Column:
    """Return a bitmask with days 1 through `day` set."""
    return single_day_mask(day) * 2 - 1


def to_day_mask(days: Column) -> Column:
    """Convert an array of days to a bitmask. A null array gives an empty mask."""
    empty_mask = lit(0).cast("long")
    return coalesce(
        aggregate(
            days, empty_mask, lambda acc, day: acc.bitwiseOR(single_day_mask(day))
        ),
        empty_mask,
    )


def last_day_in_mask(mask: Column) -> Column:
    """Return the last day set in the mask, or null if the mask is empty."""
    return when(mask != 0, length(F.bin(mask)))


def longest_run_length(mask: Column) -> Column:
    """Return the length of the longest run of consecutive days in the mask."""
    return length(array_max(split(F.bin(mask), "0")))


def run_length_ending_on(mask: Column, day: Column) -> Column:
    """Return the number of consecutive days in the mask ending on `day`, or 0 if that day is not set."""
    gaps = bitwise_not(mask).bitwiseAND(day_mask_through(day))
    return day - coalesce(last_day_in_mask(gaps), lit(0))
