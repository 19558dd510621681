"""Column functions for listing, reading and writing files from tasks on any Hadoop-compatible file system.

Spark's built-in readers skip empty files and names that start with ``_`` or ``.``, strip byte-order marks, and
load a binary file into a single value of at most 2 GB. These functions have none of those limitations. They run
in the executor JVMs with the session's Hadoop configuration. They are implemented in ``FileAccess.java``, which
is compiled on first use by Spark's bundled Janino compiler, so there is nothing to install.

Reads take the ``size`` from the file listing, and the task fails if the file's size has changed since then.
"""

from __future__ import annotations

import uuid
from functools import lru_cache
from importlib import resources
from pathlib import Path
from zipfile import ZipFile

from py4j.java_gateway import JavaObject
from pyspark import SparkContext, SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from sparedock.functions.sql import literal


def list_folder(spark: SparkSession, path: str) -> Column:
    """List a folder non-recursively as an array of ``name``, ``is_folder``, ``size`` and ``modified`` structs."""
    return _call_jvm(
        spark,
        "listFolder",
        "array<struct<name string, is_folder boolean, size long, modified long>>",
        path,
    )


def read_bytes(
    spark: SparkSession, path: str, size: str, start: str, stop: str
) -> Column:
    """Read a file's bytes from ``start`` up to ``stop`` or the end of the file."""
    return _call_jvm(
        spark,
        "readBytes",
        "binary",
        path,
        *(f"bigint({expr})" for expr in (size, start, stop)),
    )


def read_lines(
    spark: SparkSession, path: str, size: str, start: str, stop: str
) -> Column:
    """Read the bytes of the complete lines that start in a range. Adjacent ranges never skip or repeat a line."""
    return _call_jvm(
        spark,
        "readLines",
        "binary",
        path,
        *(f"bigint({expr})" for expr in (size, start, stop)),
    )


def write_file(
    spark: SparkSession, path: str, content: str = "X''", sources: str = "array()"
) -> Column:
    """Write ``content`` followed by the bytes of ``sources`` (structs of path and size) and return the total size.

    The write is atomic and overwrites any existing file with the same name, so task retries are safe.
    """
    return _call_jvm(
        spark,
        "write",
        "long",
        path,
        content,
        f"CAST({sources} AS array<struct<path string, size long>>)",
    )


def _call_jvm(
    spark: SparkSession, operation: str, result_type: str, *arguments: str
) -> Column:
    constructor, jar_uri, registered_sessions = _compile_helper_class(
        spark.sparkContext
    )
    if (session_id := spark._jsparkSession.sessionUUID()) not in registered_sessions:
        spark.sql(f"ADD JAR {literal(jar_uri)}")
        registered_sessions.add(session_id)
    jvm = spark._jvm
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    constructor_args = spark.sparkContext._gateway.new_array(jvm.Object, 2)
    constructor_args[0], constructor_args[1] = operation, spark._jsc.broadcast(
        jvm.org.apache.spark.util.SerializableConfiguration(hadoop_conf)
    )
    return Column(
        constructor.newInstance(constructor_args).applyTo(
            struct(*map(F.expr, arguments))._jc, result_type
        )
    )


@lru_cache(1)
def _compile_helper_class(context: SparkContext) -> tuple[JavaObject, str, set[str]]:
    """Compile ``FileAccess.java`` into a JAR in the directory that Spark serves to executors.

    Returns the class constructor, the JAR's URI and a set for tracking the sessions that have added the JAR.
    """
    compiler = context._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(
        resources.files(__package__)
        .joinpath("FileAccess.java")
        .read_text(encoding="utf-8")
    )
    jar_path = Path(SparkFiles.getRootDirectory(), f"sparedock-{uuid.uuid4().hex}.jar")
    with ZipFile(jar_path, "x") as jar_file:
        for class_name, bytecode in compiler.getBytecodes().items():
            jar_file.writestr(f"{class_name.replace('.', '/')}.class", bytes(bytecode))
    return (
        compiler.getClassLoader()
        .loadClass("sparedock.FileAccess")
        .getConstructors()[0],
        jar_path.as_uri(),
        set(),
    )
