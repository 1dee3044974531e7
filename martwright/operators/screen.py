"""Screening landed rows into accepted rows and quarantine records.

A rule names a reason, the condition under which a row violates it, and the
fields its quarantine payload shows. A row yields one reject per rule it
violates, in a single pass over the table. Acceptance is stated separately,
because a NULL in a tested field makes a row neither accepted nor rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REJECT_COLUMNS = ("batch_id", "source_table", "record_key", "rejection_reason", "record_payload")


@dataclass(frozen=True)
class Rule:
    reason: str
    violated: Column
    payload: tuple[str, ...] = ()


def payload_json(columns) -> Column:
    """JSON object of the landed text of the given fields, null for NULL."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})


def rejects(df: DataFrame, rules, source_table: str, key: str,
            record_key: Column | None = None) -> DataFrame:
    """One row per (landed row, violated rule).

    ``record_key`` defaults to the key column; the payload always starts with the key.
    """
    hits = F.array(*[
        F.when(F.coalesce(r.violated, F.lit(False)),
               F.struct(F.lit(r.reason).alias("reason"),
                        payload_json((key,) + tuple(c for c in r.payload if c != key)).alias("payload")))
        for r in rules])
    rk = record_key if record_key is not None else F.col(key)
    return (df.select("batch_id", rk.alias("record_key"),
                      F.explode(F.filter(hits, lambda h: h.isNotNull())).alias("hit"))
            .select("batch_id", F.lit(source_table).alias("source_table"), "record_key",
                    F.col("hit.reason").alias("rejection_reason"),
                    F.col("hit.payload").alias("record_payload")))


def null_key_row_id(key: str, prefix: str = "NULL_ID_ROWID_") -> Column:
    """A record key for rows whose own id is NULL, unique to the landed row.

    Built from the delivery, the record hash and the row's rank among identical
    rows of that delivery, so it is the same on every run over the same raw layer.
    Evaluate it only on the rows whose key is NULL.
    """
    same = Window.partitionBy("batch_id", "record_hash").orderBy("ingestion_timestamp")
    return F.concat(F.lit(prefix), F.col("batch_id"), F.lit("_"),
                    F.col("record_hash"), F.lit("_"),
                    F.row_number().over(same).cast("string"))
