"""Publishing a job's output so that readers see all of it or nothing.

Spark's file writers commit task output at job end, but a failed job still leaves an empty
folder at the target, and a job writing straight to the target cannot refuse safely once it has
started. ``publish`` writes into a fresh hidden folder beside the target and renames it into
place only after the write succeeded. On failure it removes only that hidden folder, which it
made itself in the same call. An overwrite also writes beside the old output first and then swaps the
two by renames; the old output stays under a hidden name ending in ``.replaced`` until someone removes it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

ERROR_IF_EXISTS = "errorifexists"
OVERWRITE = "overwrite"
IGNORE = "ignore"
_MODES = {ERROR_IF_EXISTS, "error", OVERWRITE, IGNORE}


class OutputExistsError(FileExistsError):
    """The output path exists and the write mode does not allow replacing it."""


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_path(spark, path)
    return bool(fs.exists(jpath))


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, jpath = _fs_path(spark, path)
    fs.mkdirs(jpath)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty when it does not exist)."""
    fs, jpath = _fs_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, jsrc = _fs_path(spark, src)
    _, jdst = _fs_path(spark, dst)
    if fs.exists(jdst):
        raise OutputExistsError(f"output path already exists: {dst}")
    fs.mkdirs(jdst.getParent())
    if not fs.rename(jsrc, jdst):
        raise OSError(f"could not move {src} to {dst}")


def rename_new(spark: SparkSession, src: str, dst: str) -> None:
    """Rename ``src`` in one step, which fails if ``dst`` exists, also if it appears at the same moment."""
    context = spark.sparkContext
    jvm, conf = context._jvm, context._jsc.hadoopConfiguration()
    source, target = jvm.org.apache.hadoop.fs.Path(src), jvm.org.apache.hadoop.fs.Path(dst)
    no_options = context._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    try:
        jvm.org.apache.hadoop.fs.FileContext.getFileContext(source.toUri(), conf).rename(source, target, no_options)
    except Py4JJavaError as failure:
        if failure.java_exception.getClass().getSimpleName() != "FileAlreadyExistsException":
            raise
        raise OutputExistsError(f"output path already exists: {dst}") from failure


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """A small text file at ``path``."""
    fs, jpath = _fs_path(spark, path)
    out = fs.create(jpath)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def any_path(spark: SparkSession, pattern: str) -> bool:
    """Whether some path matches ``pattern``."""
    fs, jpath = _fs_path(spark, pattern)
    return bool(fs.globStatus(jpath))


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove ``path``, which the caller made itself, if it is still there."""
    fs, jpath = _fs_path(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def staging_path(path: str) -> str:
    """A fresh hidden sibling of ``path`` (leading underscore: Spark readers skip it)."""
    return _hidden_sibling(path, "inprogress")


def _hidden_sibling(path: str, state: str) -> str:
    parent, slash, name = path.rstrip("/").rpartition("/")
    return f"{parent}{slash}_{name}.{uuid.uuid4().hex}.{state}"


def _swap(spark: SparkSession, new: str, path: str) -> None:
    old = _hidden_sibling(path, "replaced")
    rename(spark, path, old)
    try:
        rename(spark, new, path)
    except BaseException:
        rename(spark, old, path)
        raise


def refuse_existing(spark: SparkSession, path: str, mode: str) -> None:
    """Raise when ``mode`` does not allow an output at ``path`` that is already there."""
    if mode.lower() in (ERROR_IF_EXISTS, "error") and path_exists(spark, path):
        raise OutputExistsError(f"output path already exists: {path}")


def publish(
    spark: SparkSession,
    path: str,
    write: Callable[[str, str], None],
    mode: str = ERROR_IF_EXISTS,
) -> bool:
    """Run ``write(target, spark_mode)`` so that ``path`` receives the complete output or nothing.

    ``errorifexists`` (default) refuses an existing path before any work starts; ``ignore``
    skips the write when the path exists; ``overwrite`` replaces it once the new output is
    complete. Returns True when output was written.
    """
    mode = mode.lower()
    if mode not in _MODES:
        raise ValueError(f"unsupported write mode {mode!r}; appending to staged output is not allowed")
    refuse_existing(spark, path, mode)
    if mode == IGNORE and path_exists(spark, path):
        return False
    tmp = staging_path(path)
    try:
        write(tmp, ERROR_IF_EXISTS)
        if mode == OVERWRITE and path_exists(spark, path):
            _swap(spark, tmp, path)
        else:
            rename(spark, tmp, path)
    except BaseException:
        delete_own(spark, tmp)
        raise
    return True
