"""Column-name cleaning for model libraries that reject some characters."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

_BAD = re.compile(r"[\[\]<]")


def sanitize_names(df: DataFrame) -> DataFrame:
    """Replace ``[``, ``]`` and ``<`` in column names with ``_``; two columns
    that would end up with the same name are an error."""
    new = [_BAD.sub("_", c) for c in df.columns]
    if len(set(new)) != len(new):
        raise ValueError(f"cleaned column names collide: {new}")
    return df.toDF(*new)
