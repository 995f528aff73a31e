"""Helpers for adding computed columns to tables whose other columns are unknown."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> Column:
    """The column called exactly ``name``, whatever characters the name holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def with_fields(df: DataFrame, struct: Column, names: list[str]) -> DataFrame:
    """``df`` with the fields ``names`` of ``struct`` as its last columns.

    A column of ``df`` that has one of these names (in any letter case) is replaced.
    """
    new = {name.lower() for name in names}
    kept = [quoted(c) for c in df.columns if c.lower() not in new]
    held = f"held_{uuid.uuid4().hex[:8]}"
    fields = [F.col(held).getField(name).alias(name) for name in names]
    return df.select(*kept, struct.alias(held)).select(*kept, *fields)
