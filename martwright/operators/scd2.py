"""Type 2 slowly changing dimension.

The current version of a key is closed when the staged row's tracked values
differ (``effective_to`` = run date - 1, ``is_current`` = 0), and every staged
key without a current version gets a new one starting on the run date. Keys
missing from staging stay current; changes to untracked columns alone make no
version. A version opened by an earlier run of the same day takes the new values and keeps its key. One full outer join of current versions with staging decides all of it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.keys import assign_keys, largest_key

VERSION_COLUMNS = ("effective_from", "effective_to", "is_current", "record_hash")


def joined_text_hash(columns) -> Column:
    """Hash of the tracked text joined by '|', NULL as empty text."""
    return F.sha2(F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]), 256)


def exact_values_hash(columns) -> Column:
    """Hash that separates NULL from any value and compares numbers by value."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"}), 256)


def scd2(dim: DataFrame | None, staged: DataFrame, key: str, key_col: str, attributes,
         tracked_hash: Column, run_date: dt.date, base_key: int | None = None) -> DataFrame:
    """Next state of a type 2 dimension after loading ``staged`` on ``run_date``.

    ``attributes`` are the columns copied from staging into a new version (tracked
    and untracked). ``tracked_hash`` is computed on the staged rows.
    """
    attributes = list(attributes)
    out_cols = [key_col, key, *attributes, *VERSION_COLUMNS]
    src = staged.select(key, *attributes, tracked_hash.alias("record_hash"))
    today = F.lit(run_date)
    if dim is None:
        new = staged.select(key, *attributes) \
                    .withColumn("effective_from", today) \
                    .withColumn("effective_to", F.lit(None).cast("date")) \
                    .withColumn("is_current", F.lit(1))
        # Hashed last: numbering moves the rows, and a hash is what compresses least.
        return assign_keys(new, key_col, [key], base_key or 0).withColumn("record_hash", tracked_hash).select(*out_cols)

    current = dim.where(F.col("is_current") == 1)
    history = dim.where(F.col("is_current") != 1)
    s = src.select(key, F.col("record_hash").alias("_new_hash"), F.struct(*attributes, "record_hash").alias("_new"))
    matched = current.join(s, key, "left")
    differs = F.col("_new_hash").isNotNull() & (F.col("_new_hash") != F.col("record_hash"))
    changed, renewed = differs & (F.col("effective_from") < today), differs & (F.col("effective_from") >= today)
    still_current = matched.where(~changed).select(key)
    kept = (matched
            .withColumn("effective_to", F.when(changed, F.date_sub(today, 1)).otherwise(F.col("effective_to")))
            .withColumn("is_current", F.when(changed, F.lit(0)).otherwise(F.col("is_current")))
            .withColumns({c: F.when(renewed, F.col(f"_new.{c}")).otherwise(F.col(c)) for c in (*attributes, "record_hash")})
            .select(*out_cols))
    opened = (src.join(still_current, key, "left_anti")
              .withColumn("effective_from", today)
              .withColumn("effective_to", F.lit(None).cast("date"))
              .withColumn("is_current", F.lit(1)))
    base = base_key if base_key is not None else largest_key(dim, key_col)
    opened = assign_keys(opened, key_col, [key], base).select(*out_cols)
    return history.select(*out_cols).unionByName(kept).unionByName(opened)
