"""Stored tables that stay readable while a new version is written.

A table's folder holds its versions and a small file that names the current
one. A new version is written in full first; then the file is replaced in one
step. Readers therefore see either the old table or the new one, and one that
has begun to read the old version can finish.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

POINTER = "_current"
# Versions that a writing session leaves in place, the current one included.
KEPT = 3

_made: dict[str, list[str]] = {}


class MissingTableError(LookupError):
    """Raised when a stored table has never been published."""


def _hadoop(spark: SparkSession):
    return spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()


@contextmanager
def next_version(spark: SparkSession, path: str) -> Iterator[str]:
    """A new folder to write the next version of the table at ``path`` to. It
    becomes the current one at the end, or is removed if writing fails.

    Of the versions that this session published at ``path``, the newest ``KEPT``
    stay; versions of other sessions are never removed."""
    fs, conf = _hadoop(spark)
    path = path.rstrip("/")
    store = fs.Path(path).getFileSystem(conf)
    name = f"{time.time_ns()}-{uuid.uuid4().hex[:8]}"
    version = f"{path}/_versions/{name}"
    try:
        yield version
    except BaseException:
        store.delete(fs.Path(version), True)
        raise
    written, pointer = (store.makeQualified(fs.Path(one)) for one in (f"{version}.name", f"{path}/{POINTER}"))
    out = store.create(written, True)
    out.write(bytearray(name.encode()))
    out.close()
    replace = spark.sparkContext._gateway.new_array(fs.Options.Rename, 1)
    replace[0] = fs.Options.Rename.OVERWRITE
    fs.FileContext.getFileContext(written.toUri(), conf).rename(written, pointer, replace)
    made = _made.setdefault(path, [])
    made.append(version)
    while len(made) > KEPT:
        store.delete(fs.Path(made.pop(0)), True)


def current_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the current version, or None where nothing was published."""
    fs, conf = _hadoop(spark)
    path = path.rstrip("/")
    pointer = fs.Path(f"{path}/{POINTER}")
    store = pointer.getFileSystem(conf)
    if not store.exists(pointer):
        return None
    stream = store.open(pointer)
    name = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return f"{path}/_versions/{name}"
