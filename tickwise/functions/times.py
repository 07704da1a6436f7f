"""Parsing the two time layouts that travel in messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of bar times in quote payloads and bar messages, read as UTC.
BAR_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Layout of times written by the indicator and signal stages; the milliseconds may be missing.
ISO_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSS]XXX"


def parse_bar_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` as a UTC timestamp; null for any other layout or an impossible date."""
    return F.try_to_timestamp(text, F.lit(BAR_TIME_FORMAT))


def parse_iso_time(text: Column) -> Column:
    """ISO-8601 UTC time with a zone, with or without milliseconds (``...T09:00:00.000Z``); null if unparseable."""
    return F.try_to_timestamp(text, F.lit(ISO_TIME_FORMAT))


def format_bar_time(ts: Column) -> Column:
    return F.date_format(ts, BAR_TIME_FORMAT)


def format_iso_time(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def epoch_day(ts: Column) -> Column:
    """Whole days from 1970-01-01 to the UTC date of ``ts``."""
    return F.unix_date(F.to_date(ts)).cast("bigint")
