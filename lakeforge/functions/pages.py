"""Parsing offset/limit page responses: ``{count, next, previous, results: [...]}``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PAGE_SCHEMA = ("count bigint, next string, previous string, "
               "results array<struct<name: string, url: string>>")


def parse_page(body: Column, schema: str = PAGE_SCHEMA) -> Column:
    """The page envelope as a struct (null fields for a body that is not JSON)."""
    return F.from_json(body, schema)


def array_length(array: Column) -> Column:
    """Number of elements, null for a null array whatever the session's ANSI setting."""
    return F.when(array.isNotNull(), F.size(array))
