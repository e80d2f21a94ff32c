"""Wall-clock rendering of instants in a named zone, independent of the session zone.

``date_format`` on a TIMESTAMP renders in the session time zone. These
helpers build the UTC wall-clock as a TIMESTAMP_NTZ from epoch seconds and
move it with ``convert_timezone``, so the text depends only on the instant
and the zone asked for.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


DAY = 86_400
MAX_SECONDS = 9_000_000_000_000


def utc_wall_clock(epoch_seconds: Column) -> Column:
    """TIMESTAMP_NTZ holding the UTC wall-clock time of epoch seconds; NULL beyond what a timestamp can hold."""
    known = F.when(F.abs(epoch_seconds) <= MAX_SECONDS, epoch_seconds)
    days = F.floor(known / DAY)
    since = F.make_dt_interval(days.cast("int"), F.lit(0), F.lit(0), (known - days * DAY).cast("decimal(18,6)"))
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since


def format_in_zone(epoch_seconds: Column, zone: str, pattern: str) -> Column:
    """Epoch seconds rendered with ``pattern`` as wall-clock time in ``zone``."""
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(epoch_seconds))
    return F.date_format(local, pattern)
