"""Durable warehouse state: versioned Parquet tables and a commit log.

Every write of a table goes to a new folder; the version becomes part of the
warehouse only when a commit record naming it is added to the log. A job that
dies mid-write leaves an uncommitted folder that nothing reads, and a rerun
writes a new one, so each table write is all-or-nothing and a restart resumes
at the first step without a commit record. Folders are never rewritten.
"""

from __future__ import annotations

import datetime as dt
import json
import threading
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martwright.plans import fs

#: SHA-256 as hexadecimal text. Files hold its bytes, which take half the room: no compression shortens a hash.
HASH = "record_hash"


def packed(df: DataFrame) -> DataFrame:
    """``df`` as files hold it."""
    return df.withColumn(HASH, F.unhex(HASH)) if HASH in df.columns else df


def unpacked(df: DataFrame, schema: T.StructType | None = None) -> DataFrame:
    """What ``packed`` was given; files that hold the hash as text are read as they are. ``schema`` is that of ``df``, if known."""
    schema = schema or df.schema
    if HASH in schema.names and schema[HASH].dataType == T.BinaryType():
        return df.withColumn(HASH, F.lower(F.hex(HASH)))
    return df


def files(df: DataFrame) -> DataFrameWriter:
    """Writes ``df`` in the compression that stored tables have: they are written once, and Zstandard takes less room than Snappy."""
    return df.write.option("compression", "zstd")


@dataclass
class Record:
    kind: str                  # "delivery", "table", "step" or "run"
    name: str                  # feed table, table or step name
    day: str                   # run day, ISO date
    paths: list[str] = field(default_factory=list)   # committed data folders
    rows: int = 0
    rejected: int = 0
    status: str = "SUCCESS"
    mark: str | None = None    # watermark after a delivery, ISO timestamp
    batches: list[str] = field(default_factory=list)
    files: list[str] = field(default_factory=list)   # delivered files landed with this record
    met: str | None = None     # watermark that the delivery met, ISO timestamp
    met_by: dict[str, str | None] = field(default_factory=dict)  # the same for each of several deliveries
    by_batch: dict[str, list] = field(default_factory=dict)  # per delivery: rows delivered, rows landed, watermark after it
    parts: dict[str, str] = field(default_factory=dict)  # other tables written with this one
    schemas: dict[str, str] = field(default_factory=dict)  # schema JSON per written folder
    delivered: int = 0
    max_key: int | None = None  # largest surrogate key in a dimension version
    rejected_by: dict[str, int] = field(default_factory=dict)  # new rejects per source table
    error: str | None = None
    started_at: str | None = None
    ended_at: str | None = None
    seq: int = 0


class TableStore:
    """Tables and commit log below ``root`` (a folder on the shared file system)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log: list[Record] = [Record(**json.loads(text))
                                  for _, text in fs.read_texts(spark, f"{self.root}/_log")]
        self.log.sort(key=lambda r: r.seq)
        self._lock = threading.Lock()  # steps commit from several threads
        self._schemas: dict[str, str] = {p: sc for r in self.log for p, sc in r.schemas.items()}

    # -- log
    def commit(self, rec: Record) -> Record:
        with self._lock:
            rec.seq = (self.log[-1].seq + 1) if self.log else 1
            rec.ended_at = rec.ended_at or dt.datetime.now().isoformat()
            rec.schemas = {p: self._schemas[p] for p in rec.paths + list(rec.parts.values()) if p in self._schemas}
            fs.write_text(self.spark, f"{self.root}/_log/{rec.seq:08d}-{rec.kind}-{rec.name}.json",
                          json.dumps(asdict(rec)))
            self.log.append(rec)
        return rec

    def records(self, kind: str | None = None, name: str | None = None, day: str | None = None):
        return [r for r in self.log if (kind is None or r.kind == kind) and (name is None or r.name == name)
                and (day is None or r.day == day) and r.status == "SUCCESS"]

    def done(self, kind: str, name: str, day: str) -> Record | None:
        recs = self.records(kind, name, day)
        return recs[-1] if recs else None

    # -- data
    def new_path(self, name: str, day: str) -> str:
        return f"{self.root}/{name}/{day}-{uuid.uuid4().hex[:12]}"

    def write(self, name: str, day: str, df: DataFrame, *metrics) -> tuple[str, dict]:
        """Writes ``df`` to a new folder; returns (path, metrics) with ``rows`` and any extra
        aggregate columns observed during the same write. Nothing is committed yet."""
        path = self.new_path(name, day)
        df = packed(df)
        obs = Observation(f"w_{uuid.uuid4().hex[:8]}")
        files(df.observe(obs, F.count(F.lit(1)).alias("rows"), *metrics)).parquet(path)
        self._schemas[path] = df.schema.json()
        return path, dict(obs.get)

    def schema_of(self, path: str) -> str | None:
        return self._schemas.get(path)

    def describe(self, path: str, schema: T.StructType) -> None:
        """Notes the schema of a written folder for the record that commits it."""
        self._schemas[path] = schema.json()

    def read(self, paths: list[str], schema: str | None = None, without: tuple[str, ...] = ()) -> DataFrame | None:
        """Reads committed folders; with a recorded schema no file footer is opened. Columns ``without`` are left out where a folder has them."""
        if not paths:
            return None
        if not schema:
            return unpacked(self.spark.read.parquet(*paths)).drop(*without)
        alike: dict[str, list[str]] = {}  # folders by their schema, as an older one can hold hashes as text
        for path in paths:
            alike.setdefault(self._schemas.get(path, schema).replace('"nullable":false', '"nullable":true'), []).append(path)
        out = None
        for text, some in alike.items():
            fields = T.StructType.fromJson(json.loads(text))
            part = unpacked(self.spark.read.schema(fields).parquet(*some), fields).drop(*without)
            out = part if out is None else out.unionByName(part)
        return out

    def read_record(self, rec: Record, part: str | None = None) -> DataFrame:
        paths = [rec.parts[part]] if part else rec.paths
        return self.read(paths, rec.schemas.get(paths[0]))

    def latest(self, name: str, before: str | None = None, on: str | None = None) -> Record | None:
        """Last committed version of table ``name`` (written before day ``before`` or on day ``on``)."""
        recs = [r for r in self.records("table", name)
                if (before is None or r.day < before) and (on is None or r.day == on)]
        return max(recs, key=lambda r: (r.day, r.seq), default=None)  # a later day's table can be written first

    def table(self, name: str, before: str | None = None) -> DataFrame | None:
        rec = self.latest(name, before)
        return self.read_record(rec) if rec else None

    def appended(self, name: str, before: str | None = None) -> DataFrame | None:
        """An append-only table: the union of every committed part (written before day ``before``)."""
        recs = [r for r in self.records("table", name) if r.paths and (before is None or r.day < before)]
        paths = [p for r in recs for p in r.paths]
        return self.read(paths, recs[0].schemas.get(paths[0])) if recs else None
