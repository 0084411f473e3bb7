"""Normalizing nested records into flat tables.

Struct fields become columns named ``parent__child``; every array becomes a
child table holding the parent's key, the element's position and the
element's fields, normalized the same way. Each table is a plain DataFrame
derived from the input, so nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEPARATOR = "__"


def _flat_columns(schema: T.StructType, prefix: str = "",
                  path: Column | None = None) -> tuple[list[Column], list[tuple[str, Column, T.ArrayType]]]:
    columns, arrays = [], []
    for field in schema.fields:
        name = f"{prefix}{SEPARATOR}{field.name}" if prefix else field.name
        col = F.col(f"`{field.name}`") if path is None else path.getField(field.name)
        if isinstance(field.dataType, T.StructType):
            more, nested = _flat_columns(field.dataType, name, col)
            columns += more
            arrays += nested
        elif isinstance(field.dataType, T.ArrayType):
            arrays.append((name, col, field.dataType))
        else:
            columns.append(col.alias(name))
    return columns, arrays


def normalize_records(df: DataFrame, key: Sequence[str], table: str = "root") -> dict[str, DataFrame]:
    """Split ``df`` into a flat parent table and one child table per array.

    ``key`` names the parent's key columns; a child table carries them as
    ``<table>__<key>`` plus ``_pos``, the 0-based position in the array. An
    array of scalars gives a child column named ``value``.
    """
    columns, arrays = _flat_columns(df.schema)
    tables = {table: df.select(*columns)}
    parent_key = [F.col(f"`{k}`").alias(f"{table}{SEPARATOR}{k}") for k in key]
    for name, col, dtype in arrays:
        child_name = f"{table}{SEPARATOR}{name}"
        exploded = df.select(*parent_key, F.posexplode(col).alias("_pos", "_elem"))
        child_key = [f"{table}{SEPARATOR}{k}" for k in key] + ["_pos"]
        if isinstance(dtype.elementType, T.StructType):
            flat = exploded.select(*child_key, "_elem.*")
            tables.update(normalize_records(flat, child_key, child_name))
        else:
            tables[child_name] = exploded.select(*child_key, F.col("_elem").alias("value"))
    return tables


def _settled(dtype: T.DataType) -> T.DataType:
    """Decimals as doubles, fields that are null everywhere as text; values of several kinds stay variants."""
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _settled(f.dataType)) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_settled(dtype.elementType))
    return T.DoubleType() if isinstance(dtype, T.DecimalType) else T.StringType() if isinstance(dtype, T.NullType) else dtype


def typed_records(df: DataFrame, record: str = "record") -> DataFrame:
    """``df`` with its variant column ``record`` as a struct that has a field for whatever any record holds, however rare.

    One aggregation merges the schemas of all records. Records that aren't objects give null fields.
    """
    kind = F.schema_of_variant(F.col(record)).startswith("OBJECT")
    merged = df.where(kind).agg(F.schema_of_variant_agg(record)).first()[0]
    schema = _settled(T.DataType.fromDDL(merged.replace("OBJECT<", "STRUCT<"))) if merged.startswith("OBJECT<") else T.StructType()
    return df.withColumn(record, F.from_json(F.when(kind, F.to_json(record)), schema))


def split_mixed(df: DataFrame) -> DataFrame:
    """Each column whose values are of several kinds as two: numbers under its name, anything else as text under ``<name>__text``."""
    columns = []
    for field in df.schema.fields:
        column = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.VariantType):
            number = F.schema_of_variant(column).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
            columns += [F.when(number, F.try_variant_get(column, "$", "double")).alias(field.name),
                        F.when(~number, F.try_variant_get(column, "$", "string")).alias(f"{field.name}{SEPARATOR}text")]
        else:
            columns.append(column)
    return df.select(*columns)
