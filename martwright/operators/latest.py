"""Keep the latest row per key.

Implemented as a grouped maximum over a struct whose leading fields are the
ordering columns, so Spark combines rows map-side before the shuffle: a key
holding a large share of the rows never lands whole in one task.
Remaining ties are broken by the row's other columns, deterministically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_latest(df: DataFrame, keys, order_by) -> DataFrame:
    """One row per ``keys``: the greatest by ``order_by`` (columns or names, all descending)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    # A column that is named in ``order_by`` goes in once, at its place in the order.
    named = {o: f"_o{i}" for i, o in enumerate(order_by) if isinstance(o, str) and o in df.columns}
    rest = [c for c in df.columns if c not in keys and c not in named]
    ordered = df.select(*keys, *[(F.col(o) if isinstance(o, str) else o).alias(f"_o{i}")
                                 for i, o in enumerate(order_by)], *rest)
    packed = ", ".join([f"_o{i}" for i in range(len(order_by))] + [f"`{c}`" for c in rest])
    return (ordered.groupBy(*keys).agg(F.expr(f"max(struct({packed}))").alias("_w"))
            .selectExpr(*[f"`{k}`" for k in keys], *[f"_w.`{named.get(c, c)}` AS `{c}`" for c in df.columns if c not in keys]))
