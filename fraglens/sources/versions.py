"""Table versions, and the list of those in force.

A job writes each new version of a table to a folder of its own. Nothing reads
it until a list names it: ``<store>/_in_force/<number>.json`` holds, for every
table, the version to read. The list with the highest number counts, and a new
one appears whole or not at all. So several tables change together, a job that
dies between two writes changes nothing, and of two jobs that replace the same
table at once the later one is told instead of silently undoing the other.

A version is a folder, or for a table kept in parts (such as months) a folder
for each part, so that a new version can share the parts that stay the same.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

#: A folder, or a folder for each part.
Version = str | dict[str, str]

LISTS = "_in_force"


class ChangedMeanwhile(RuntimeError):
    """Another job replaced a table that this one was about to replace; run the job again."""


def new_folder(root: str, name: str) -> str:
    """An unused folder for a version of table ``name``; later ones sort after earlier ones."""
    return f"{root.rstrip('/')}/{name}/v-{time.time_ns():020d}-{uuid.uuid4().hex}"


def write(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` to a new folder, which no list names yet."""
    path = new_folder(root, name)
    df.write.mode("errorifexists").parquet(path)
    return path


def read(spark: SparkSession, version: Version) -> DataFrame:
    """The rows of a version."""
    return spark.read.parquet(*([version] if isinstance(version, str) else version.values()))


def made_at(version: Version) -> str:
    """When the newest folder of a version was named; later ones compare as greater."""
    folders = [version] if isinstance(version, str) else version.values()
    return max((part for folder in folders for part in folder.split("/") if part.startswith("v-")), default="")


def _lists(spark: SparkSession, store: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{store.rstrip('/')}/{LISTS}")
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def _newest(spark: SparkSession, store: str) -> tuple[int, dict[str, Version]]:
    folder, fs = _lists(spark, store)
    found = fs.globStatus(spark._jvm.org.apache.hadoop.fs.Path(folder, "*.json")) or []
    newest = max((f.getPath() for f in found), key=lambda p: p.getName(), default=None)
    if newest is None:
        return 0, {}
    stream = fs.open(newest)
    try:
        text = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return int(newest.getName().removesuffix(".json")), json.loads(text)


def in_force(spark: SparkSession, store: str) -> dict[str, Version]:
    """The version to read of every table that has one under ``store``."""
    return _newest(spark, store)[1]


def put_in_force(spark: SparkSession, store: str, changes: dict[str, Version],
                 seen: dict[str, Version] | None = None, based_on: Iterable[str] = ()) -> None:
    """Name new versions of some tables, all at once; the other tables keep theirs.

    With ``seen``, the versions that the caller started from, it raises
    ``ChangedMeanwhile`` if one of the tables to change, or of those they are
    ``based_on``, is no longer at that version.
    """
    jvm = spark._jvm
    folder, fs = _lists(spark, store)
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark._jsc.hadoopConfiguration())
    keep_existing = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    while True:
        number, current = _newest(spark, store)
        if seen is not None:
            changed = [name for name in [*changes, *based_on] if current.get(name) != seen.get(name)]
            if changed:
                raise ChangedMeanwhile(f"replaced by another job since this one began: {', '.join(changed)}")
        draft = jvm.org.apache.hadoop.fs.Path(folder, f"{uuid.uuid4().hex}.draft")
        stream = fs.create(draft, False)
        try:
            stream.write(json.dumps(current | changes, indent=1).encode())
        finally:
            stream.close()
        try:
            files.rename(draft, jvm.org.apache.hadoop.fs.Path(folder, f"{number + 1:012d}.json"), keep_existing)
            return
        except Py4JJavaError as error:
            fs.delete(draft, False)
            if "FileAlreadyExists" not in str(error.java_exception):
                raise
