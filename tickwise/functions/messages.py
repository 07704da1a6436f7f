"""JSON codecs for the three topics: bars, indicators and signals.

Decoding uses fixed schemas with Spark's permissive JSON reader, see ``with_parsed``. Bare ``NaN`` and ``Infinity`` parse as the IEEE values, so
later stages must screen them.

Encoding uses ``to_json`` which leaves out null fields and keeps field order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.functions.times import format_bar_time, format_iso_time

CORRUPT_FIELD = "_corrupt"

PRICE_FIELDS = ["open", "high", "low", "close"]
INDICATOR_FIELDS = ["moving_average", "ema", "rsi"]


def _schema(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType(
        [T.StructField(n, t, True) for n, t in fields]
        + [T.StructField(CORRUPT_FIELD, T.StringType(), True)]
    )


BAR_VALUE_SCHEMA = _schema(
    [("timestamp", T.StringType())]
    + [(f, T.DoubleType()) for f in PRICE_FIELDS]
    + [("volume", T.LongType())]
)

INDICATOR_VALUE_SCHEMA = _schema(
    [("timestamp", T.StringType())]
    + [(f, T.DoubleType()) for f in PRICE_FIELDS]
    + [("volume", T.LongType())]
    + [(f, T.DoubleType()) for f in INDICATOR_FIELDS]
)

# Older signal stages read every number as a 32-bit float; this schema reproduces them.
INDICATOR_VALUE_SCHEMA_FLOAT32 = _schema(
    [("timestamp", T.StringType())]
    + [(f, T.FloatType()) for f in PRICE_FIELDS]
    + [("volume", T.FloatType())]
    + [(f, T.FloatType()) for f in INDICATOR_FIELDS]
)

SIGNAL_VALUE_SCHEMA = _schema(
    [
        ("timestamp", T.StringType()),
        ("close", T.DoubleType()),
        ("ema", T.DoubleType()),
        ("rsi", T.DoubleType()),
        ("signal", T.StringType()),
    ]
)

# Enough to place a message or history item in time.
TIME_SCHEMA = _schema([("timestamp", T.StringType())])

JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD}


def utf8(binary: Column) -> Column:
    return binary.cast("string")


def _kinds(schema: T.StructType, kept: type[T.DataType]) -> T.StructType:
    """The fields of ``schema`` as variants, which remember the JSON type, but for those of type ``kept`` and the corrupt field."""
    plain = [f for f in schema if f.name == CORRUPT_FIELD or isinstance(f.dataType, kept)]
    return T.StructType([f if f in plain else T.StructField(f.name, T.VariantType()) for f in schema])


def _is_text(variant: Column) -> Column:
    return F.coalesce(F.schema_of_variant(variant) == "STRING", F.lit(False))


def with_parsed(df: DataFrame, value: str, schema: T.StructType, name: str = "_v") -> DataFrame:
    """``df`` with its JSON messages in column ``value`` parsed into the struct ``name``.

    The struct has the fields of ``schema`` and ``corrupt``. A field of the wrong JSON type is null and
    makes the message corrupt; missing, JSON-null and unknown fields do not. All fields are null if
    the value is no JSON object or more text follows the object.

    Each message is parsed once. The JSON reader takes any value for a text, so texts are read as variants. It
    also takes ``"NaN"`` in quotes for a number and stops at the end of the first object. Messages in which
    that may matter are read again, with the types of all fields: those with such a quoted word, and those in
    which the first closing brace is not the end. Both parses and the checks go through a generator, since the
    optimizer would otherwise repeat them for each use of a field, and once more in a filter.
    """
    text = F.col(value).cast("string")
    quoted_word = text.contains('NaN"') | text.contains('INF"') | text.contains('Infinity"')
    unclear = (F.instr(text, "}") != F.length(F.rtrim(text))) | quoted_word
    parsed = F.from_json(text, _kinds(schema, (T.NumericType,)), JSON_OPTIONS)
    read = df.select("*", F.inline(F.array(F.struct(parsed.alias("_parsed"), F.when(unclear, text).alias("_unclear")))))

    every_kind = T.ArrayType(_kinds(T.StructType([f for f in schema if f.name != CORRUPT_FIELD]), ()))
    again = F.from_json(F.concat(F.lit("["), F.col("_unclear"), F.lit("]")), every_kind)
    read = read.select("*", F.inline(F.array(F.struct(again.alias("_again")))))

    whole = F.col("_unclear").isNull() | F.coalesce(F.size("_again") == 1, F.lit(False))
    fields, wrong = [], F.col("_parsed").isNull() | F.col(f"_parsed.{CORRUPT_FIELD}").isNotNull() | ~whole
    for field in schema:
        if field.name == CORRUPT_FIELD:
            continue
        found = F.col(f"_parsed.{field.name}")
        if isinstance(field.dataType, T.StringType):
            right = _is_text(found)
            wrong = wrong | F.coalesce(~right & (F.schema_of_variant(found) != "VOID"), F.lit(False))
            found = F.variant_get(found, "$", "string")
        else:
            right = ~_is_text(F.get("_again", F.lit(0))[field.name])
            wrong = wrong | ~right
        fields.append(F.when(whole & right, found).alias(field.name))
    checked = F.struct(*fields, wrong.alias("corrupt"))
    return read.select(*df.columns, F.inline(F.array(F.struct(checked.alias(name)))))


def is_object(value: Column) -> Column:
    """Whether a message value is one JSON object and nothing else."""
    alone = F.from_json(F.concat(F.lit("["), value.cast("string"), F.lit("]")), "array<map<string,variant>>")
    return F.coalesce(F.size(alone) == 1, F.lit(False))


def encode_bar_value(df_cols: dict[str, Column] | None = None) -> Column:
    """Six-field bar message: timestamp text, four prices and the volume."""
    c = df_cols or {}
    ts = c.get("ts", F.col("ts"))
    return F.encode(
        F.to_json(
            F.struct(
                format_bar_time(ts).alias("timestamp"),
                *[c.get(f, F.col(f)).alias(f) for f in PRICE_FIELDS],
                c.get("volume", F.col("volume")).alias("volume"),
            )
        ),
        "UTF-8",
    )


def encode_indicator_value() -> Column:
    """Nine-field indicator message; null fields are left out."""
    return F.encode(
        F.to_json(
            F.struct(
                format_iso_time(F.col("ts")).alias("timestamp"),
                *[F.col(f) for f in PRICE_FIELDS],
                F.col("volume"),
                *[F.col(f) for f in INDICATOR_FIELDS],
            )
        ),
        "UTF-8",
    )


def encode_signal_value(timestamp_text: Column) -> Column:
    """Five-field signal message; the time text is passed through unchanged."""
    return F.encode(
        F.to_json(
            F.struct(
                timestamp_text.alias("timestamp"),
                F.col("close"),
                F.col("ema"),
                F.col("rsi"),
                F.col("signal"),
            )
        ),
        "UTF-8",
    )


def encode_key(symbol: Column) -> Column:
    return F.encode(symbol, "UTF-8")
