"""Column expressions that read the text fields of incident records.

Every helper returns a ``Column`` built from Spark built-ins, so the work stays
inside the JVM and whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Offence codes treated as violent (homicide, criminal sexual assault, robbery,
# aggravated battery and assault), in ascending text order.
VIOLENT_CODES = (
    "0110", "0130", "0261", "0262", "0263", "0264", "0265", "0266",
    "0271", "0272", "0273", "0274", "0275", "0281", "0291", "0312",
    "0313", "031A", "031B", "0320", "0325", "0326", "0330", "0331",
    "0334", "0337", "033A", "033B", "0340", "1753", "1754",
)

# Texts read as a true or false flag, after trimming and lower-casing.
TRUE_TEXTS = ("true", "t", "yes", "y", "1")
FALSE_TEXTS = ("false", "f", "no", "n", "0")

# Occurrence and update times are written as "MM/dd/yyyy hh:mm:ss AM" on the
# local wall clock. The pattern fixes every position, so the parts can be cut
# out with substring once it matches.
WALL_CLOCK_PATTERN = r"^\d{2}/\d{2}/\d{4} (0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wall_clock(c: str | Column) -> Column:
    """Text in ``MM/dd/yyyy hh:mm:ss AM|PM`` as a ``timestamp_ntz``; else NULL.

    No time zone is applied, so daylight-saving gaps cannot shift a value.
    Impossible dates such as 02/30 or 00/00/0000 give NULL instead of failing.
    """
    c = col(c)

    def part(start: int, length: int) -> Column:
        return F.substring(c, start, length).try_cast("int")

    hour12 = part(12, 2) % 12
    hour = F.when(F.substring(c, 21, 2) == "PM", hour12 + 12).otherwise(hour12)
    return F.when(
        c.rlike(WALL_CLOCK_PATTERN),
        F.try_make_timestamp_ntz(part(7, 4), part(1, 2), part(4, 2), hour, part(15, 2), part(18, 2)),
    )


def is_true(c: str | Column) -> Column:
    """True when the text reads as yes; NULL and any other text are False."""
    return F.coalesce(F.lower(F.trim(col(c))).isin(*TRUE_TEXTS), F.lit(False))


def read_flag(c: str | Column) -> Column:
    """Boolean of a yes/no text; NULL when it is neither."""
    t = F.lower(F.trim(col(c)))
    return F.when(t.isin(*TRUE_TEXTS), F.lit(True)).when(t.isin(*FALSE_TEXTS), F.lit(False))


def is_flag_text(c: str | Column) -> Column:
    """Whether the text reads as a yes/no flag at all (NULL is not)."""
    t = F.lower(F.trim(col(c)))
    return F.coalesce(t.isin(*TRUE_TEXTS, *FALSE_TEXTS), F.lit(False))


def is_valid_beat(c: str | Column) -> Column:
    """A usable beat key: non-empty and ASCII digits only."""
    return F.coalesce(col(c).rlike(r"^[0-9]+\z"), F.lit(False))


def violent_flag(c: str | Column) -> Column:
    """1 when the code equals a violent code exactly (no trimming), else 0."""
    return F.when(col(c).isin(*VIOLENT_CODES), F.lit(1)).otherwise(F.lit(0))


def week_start(day: str | Column) -> Column:
    """The Monday on or before a date."""
    d = col(day)
    return F.date_sub(d, F.weekday(d))


def iso_weekday(day: str | Column) -> Column:
    """Day of week with Monday = 1 through Sunday = 7."""
    return F.weekday(col(day)) + 1


def empty_to_null(c: str | Column) -> Column:
    c = col(c)
    return F.when(c != "", c)


def hour_start(ts: str | Column) -> Column:
    """The wall-clock hour holding a ``timestamp_ntz``, as ``timestamp_ntz``.

    Built from the calendar parts, so no session time zone is involved (a
    truncation through a zoned timestamp would move hours that fall in a
    daylight-saving gap of the session zone)."""
    t = col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def wall_clock_literal(value: str) -> Column:
    """A ``timestamp_ntz`` literal from ``yyyy-MM-dd HH:mm:ss`` text, free of
    any machine or session time zone."""
    return F.lit(value).cast("timestamp_ntz")
