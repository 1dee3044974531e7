"""Upsert of a keyed snapshot: matched rows are replaced, new rows added, none deleted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(target: DataFrame | None, source: DataFrame, keys, keep=()) -> DataFrame:
    """Next snapshot of ``target`` after merging ``source`` by ``keys``.

    ``source`` must hold one row per key. Columns named in ``keep`` (surrogate
    keys, first-seen stamps) keep the target's value for matched rows; for new
    rows they come from ``source``.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if target is None:
        return source
    old = target.select(*keys, F.struct("*").alias("_old"))
    new = source.select(*keys, F.struct(*target.columns).alias("_new"))
    merged = old.join(new, keys, "full")  # one join, so that neither side is worked out twice

    def merge(column: str):
        if column in keys:
            return F.col(column)
        was, now = F.col("_old")[column], F.col("_new")[column]
        return F.coalesce(was, now) if column in keep else F.when(F.col("_new").isNull(), was).otherwise(now)

    return merged.select(*[merge(c).alias(c) for c in target.columns])
