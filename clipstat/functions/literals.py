"""Small configuration lists inlined into expressions.

A Python list turned into ``array(lit, lit, ...)`` becomes hundreds of expression
nodes that the analyzer has to walk for every plan.  These helpers pass the list
as one string literal that a built-in function parses; the optimizer folds the
call into a single constant, so the list costs one node and is evaluated once.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_SEP = "\u0001"


def text_array(values: Sequence[str]) -> Column:
    """ARRAY<STRING> constant of ``values`` (order kept)."""
    if not values:
        return F.array().cast("array<string>")
    for v in values:
        if _SEP in v:
            raise ValueError("list item holds the separator character")
    return F.split(F.lit(_SEP.join(values)), _SEP)


def json_constant(value, schema: str) -> Column:
    """Constant of a JSON-serialisable value parsed with a DDL ``schema``."""
    return F.from_json(F.lit(json.dumps(value, ensure_ascii=False)), schema)
