"""Decoding JSON sale events with built-in JSON functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fields of a sale event as published on the topic.
EVENT_SCHEMA = T.StructType([
    T.StructField("evento_id", T.StringType()),
    T.StructField("cliente_id", T.LongType()),
    T.StructField("produto_id", T.LongType()),
    T.StructField("categoria", T.StringType()),
    T.StructField("quantidade", T.IntegerType()),
    T.StructField("valor_total", T.DoubleType()),
    T.StructField("data_venda", T.StringType()),
])
EVENT_FIELDS = [f.name for f in EVENT_SCHEMA.fields]

# Zone-less event time: date, 'T' or a space, time, and up to 6 fraction digits.
EVENT_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


# Kinds of JSON values that each field's type accepts.
TEXT, WHOLE, NUMBER = r"^STRING", r"^BIGINT", r"^(BIGINT|DECIMAL|DOUBLE|FLOAT)"
KINDS = {T.StringType(): TEXT, T.LongType(): WHOLE, T.IntegerType(): WHOLE, T.DoubleType(): NUMBER}

LISTED_EVENTS = f"array<struct<{', '.join(f'{name}: variant' for name in EVENT_FIELDS)}>>"


def parse_object(body: Column) -> Column:
    """The JSON object that is all of ``body``, as a variant; null for anything else.

    Inside brackets, text after an object is no longer valid, and several
    objects in a row show as several elements.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    only = F.try_variant_get(listed, "$[0]", "variant")
    several = F.try_variant_get(listed, "$[1]", "variant")
    return F.when(several.isNull() & F.schema_of_variant(only).startswith("OBJECT"), only)


def parse_listed(body: Column) -> Column:
    """``body`` read as the inside of a JSON list: one struct of untyped event fields per object, null for other values.

    Inside brackets, text after an object is no longer valid, and several
    objects in a row show as several elements.
    """
    return F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))), "$", LISTED_EVENTS)


def only_event(listed: Column) -> Column:
    """The event of a body that is a single JSON object; null for anything else."""
    return F.when(F.size(listed) == 1, listed[0])


def parse_event_time(text: Column) -> Column:
    """Wall-clock event time text read in the session time zone (UTC), else null."""
    return F.when(text.rlike(EVENT_TIME_TEXT), text.try_cast("timestamp"))


def event_fields(event: Column) -> list[Column]:
    """The fields of a parsed event; a missing field or one of the wrong kind is null on its own."""
    fields = []
    for field in EVENT_SCHEMA.fields:
        value = event[field.name]
        if field.dataType == T.IntegerType():  # whole numbers are stored as bigint, and read as such much faster
            typed = F.try_variant_get(value, "$", "bigint").try_cast("int")
        else:
            typed = F.try_variant_get(value, "$", field.dataType.simpleString())
        fields.append(F.when(F.schema_of_variant(value).rlike(KINDS[field.dataType]), typed).alias(field.name))
    return fields[:-1] + [parse_event_time(fields[-1]).alias("data_venda")]


def partition_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, used as the ``dt`` partition value."""
    return F.to_date(ts)
