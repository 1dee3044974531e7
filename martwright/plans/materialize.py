"""Writing intermediate tables to the checkpoint folder and reading them back.

A written Parquet table cuts lineage (a lost executor recomputes from the table,
not from the raw feeds), is computed once however many later steps read it, and
on re-read gets column pruning and filter pushdown like any source.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from martwright.plans.store import files, packed, unpacked
from martwright.plans.warehouse import Sink
from martwright.session import checkpoint_root


class Scratch(Sink):
    """A folder of this run's intermediate tables below the checkpoint root."""

    def __init__(self, spark: SparkSession, purpose: str = "scratch"):
        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/martwright/{purpose}-{uuid.uuid4().hex[:12]}"

    def table(self, name: str, df: DataFrame) -> DataFrame:
        return self(name, df)

    def __call__(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{name}"
        files(packed(df)).mode("errorifexists").parquet(path)
        return unpacked(self.spark.read.parquet(path))
