"""Ordering keys that encode the panel's tie-breaking rules as sortable values.

Spark compares structs field by field with NULL below every value, so
``max(struct(...))`` and ``min(struct(...))`` pick a whole row by a composite
order inside one partial hash/sort aggregate.  That replaces a window sort
over each group and lets the map side pre-reduce before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def newest_row(vintage: str | Column, value: str | Column, *payload: Column) -> Column:
    """Struct whose maximum is the newest vintage, then the larger value with NULL last.

    NULL sorts lowest inside a struct, so the maximum prefers any non-NULL value
    over a NULL one at the same vintage.
    """
    v = F.col(vintage) if isinstance(vintage, str) else vintage
    x = F.col(value) if isinstance(value, str) else value
    return F.struct(v.alias("vintage"), x.alias("value"), *payload)
