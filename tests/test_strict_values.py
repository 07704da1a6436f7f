"""Fields of the wrong JSON type, strict numbers, and counts that hold for any partitioning."""

from helpers import T0, messages
from pyspark.sql import functions as F

from tickwise.functions.numbers import strict_double, strict_long
from tickwise.operators.bars import decode_bars


def decoded(spark, decode, *values):
    """Made-up messages, some with fields of the wrong type."""
    return decode(messages(spark, [("A.XF", v, 0, i, T0) for i, v in enumerate(values)])).orderBy("offset").collect()


def test_wrong_types_are_null_and_corrupt(spark):
    good = b'{"timestamp": "2024-01-02 09:00:00", "open": 1.5, "volume": 3}'
    number_time = b'{"timestamp": 1704186000, "open": 1.5}'
    quoted_nan = b'{"timestamp": "2024-01-02 09:00:00", "open": "NaN", "high": NaN}'
    rows = decoded(spark, decode_bars, good, number_time, quoted_nan)
    assert [r.corrupt for r in rows] == [False, True, True]
    assert [r.timestamp_text is None for r in rows] == [False, True, False]
    assert [r.open for r in rows] == [1.5, 1.5, None]


def test_fields_inside_extra_objects_do_not_count(spark):
    """A made-up extra object repeats field names with values of other types, deeper than any real message."""
    deep = b'{"timestamp": "2024-01-02 09:00:00", "close": 2, "meta": {"timestamp": 5, "open": "NaN", "a": {"b": {"c": {"d": {}}}}}}'
    objects = b'{"timestamp": {"timestamp": "x"}, "close": 2, "volume": 1.5}'
    first, spoiled, second = decoded(spark, decode_bars, deep, deep + b" x", objects)
    assert (first.timestamp_text, first.close, first.corrupt) == ("2024-01-02 09:00:00", 2.0, False)
    assert (spoiled.timestamp_text, spoiled.close, spoiled.corrupt) == (None, None, True)
    assert (second.timestamp_text, second.close, second.volume, second.corrupt) == (None, 2.0, None, True)


def test_numbers_end_where_the_text_ends(spark):
    row = spark.createDataFrame([("12\n", "12")], "a string, b string").select(
        strict_double(F.col("a")), strict_long(F.col("a")), strict_double(F.col("b")), strict_long(F.col("b"))
    ).first()
    assert tuple(row) == (None, None, 12.0, 12)
