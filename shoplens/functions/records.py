"""Expressions for comma-separated log records.

A record is one whitespace-free token such as ``s,2014-04-01T10:00:00Z,item,3,1``.
Trailing commas are dropped before splitting, so ``a,b,c,d,`` has four fields,
and there is no quoting.  Times are read as wall-clock times: any ``Z`` or
offset is ignored and the session time zone plays no part.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def record_fields(record: Column | str) -> Column:
    """Split a record into its fields after deleting trailing commas."""
    record = F.col(record) if isinstance(record, str) else record
    return F.split(F.regexp_replace(record, ",+$", ""), ",")


def field(fields: Column | str, index: int) -> Column:
    """Field ``index`` (0-based) of a split record, or null when it is missing."""
    fields = F.col(fields) if isinstance(fields, str) else fields
    return F.get(fields, index)


#: ISO-8601 date-times: 2014-04-01T10:00[:00[.123]] or 20140401T1000[00[.123]], then nothing, Z or an offset.
EXTENDED_TIME = r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d([.,]\d{1,9})?)?(Z|[+-]\d\d(:?\d\d)?)?$"
BASIC_TIME = r"^(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(?:(\d\d)([.,]\d{1,9})?)?(?:Z|[+-]\d\d(?::?\d\d)?)?$"


def wall_clock(text: Column) -> Column:
    """ISO-8601 text as a ``timestamp_ntz``; null when it is not a valid date-time.

    Date and time are both needed, in the extended or the basic form, with
    every part in full width.

    The cast keeps the written date and time and drops a ``Z`` or an offset,
    so ``2014-04-01T23:30:00-05:00`` is 23:30 whatever the session zone.
    """
    written = F.regexp_replace(text, r"(Z|[+-]\d\d(:?\d\d)?)$", "")
    basic = F.regexp_replace(text, BASIC_TIME, "$1-$2-$3T$4:$5:$6$7")
    basic = F.regexp_replace(basic, ":$", "")
    form = F.when(text.rlike(EXTENDED_TIME), written).when(text.rlike(BASIC_TIME), basic)
    return F.replace(form, F.lit(","), F.lit(".")).try_cast("timestamp_ntz")


def checked_long(text: Column) -> Column:
    """Text as a 64-bit integer; null when it is not one."""
    return text.try_cast("bigint")


def whole_number(text: Column) -> Column:
    """Text of digits, with or without a sign, as a 64-bit integer; null for any other text."""
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))
