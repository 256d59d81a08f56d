"""Small files in shared folders: listed, read, and created by one writer only."""

from __future__ import annotations

import os
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as that system knows it."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = location.getFileSystem(spark._jsc.hadoopConfiguration())
    return system, system.makeQualified(location)


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder`` but for hidden ones; none if it does not exist."""
    system, location = _located(spark, folder)
    names = [s.getPath().getName() for s in system.listStatus(location)] if system.exists(location) else []
    return sorted(name for name in names if not name.startswith("."))


def read_text(spark: SparkSession, path: str) -> str:
    system, location = _located(spark, path)
    stream = system.open(location)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create the file ``path`` with ``text``, unless it exists; say whether this call made it.

    Of several callers at once exactly one succeeds, and readers see the whole text or
    no file: the text is written beside and then takes its name in one step.  The file
    system must rename atomically, as HDFS and local disks do.
    """
    system, location = _located(spark, path)
    system.mkdirs(location.getParent())
    if system.getUri().getScheme() == "file":
        return _link(location.toUri().getPath(), text)
    return _rename(spark, system, location, text)


def _link(path: str, text: str) -> bool:
    """A local rename would replace an existing file; a link does not."""
    beside = f"{os.path.dirname(path)}/.{uuid.uuid4().hex}"
    with open(beside, "x", encoding="utf-8") as file:
        file.write(text)
    try:
        os.link(beside, path)
        return True
    except FileExistsError:
        return False
    finally:
        os.remove(beside)


def _rename(spark: SparkSession, system, location, text: str) -> bool:
    jvm = spark._jvm
    beside = jvm.org.apache.hadoop.fs.Path(location.getParent(), f".{uuid.uuid4().hex}")
    stream = system.create(beside, False)
    stream.write(bytearray(text, "utf-8"))
    stream.close()
    keep_existing = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    try:
        jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            system.getUri(), spark._jsc.hadoopConfiguration()).rename(beside, location, keep_existing)
        return True
    except Py4JJavaError as error:
        if system.exists(location):
            system.delete(beside, False)
            return False
        raise error
