"""Small files on the cluster's file system, through Hadoop's FileSystem API.

Used only for the warehouse's commit log: one tiny JSON file per committed step.
A file is written under a temporary name and renamed into place, so a reader
sees either the whole record or nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Writes ``text`` to ``path`` atomically (temporary file, then rename)."""
    fs, target = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(target.getParent(), f"_tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, target):
        raise OSError(f"could not commit {path}")


def read_texts(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    """(name, text) of every committed file directly in ``folder``, sorted by name."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isFile() and not name.startswith("_tmp-"):
            stream = fs.open(st.getPath())
            try:
                reader = spark.sparkContext._jvm.java.io.BufferedReader(
                    spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
                lines = []
                line = reader.readLine()
                while line is not None:
                    lines.append(line)
                    line = reader.readLine()
            finally:
                stream.close()
            out.append((name, "\n".join(lines)))
    return sorted(out)
