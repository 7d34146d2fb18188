"""Session-level helpers: shared work folders, size-checked joins and materialisation."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Applications that already received the package archive.
_SHIPPED: set[str] = set()

# Largest join side shipped to every task as a broadcast.
BROADCAST_BYTE_LIMIT = 32 * 1024 * 1024


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster that setting must point at shared storage. Only a local session without
    the setting gets a fresh private folder, which is then registered on the session.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        root = tempfile.mkdtemp(prefix="cosecha-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one job's output under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, "cosecha-work", f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and read it back.

    This cuts the lineage of a multi-stage result, so later stages and lost executors
    restart from the written table instead of recomputing from raw data.
    """
    path = work_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(table: DataFrame, name: str) -> str:
    """``name``, with as many underscores after it as it takes to be no column of ``table``."""
    taken = {column.lower() for column in table.columns}
    while name.lower() in taken:
        name += "_"
    return name


def in_written_order(docs: DataFrame, place: str = "place") -> DataFrame:
    """``docs`` plus a column ``place``: the number of each row, from 0, in the order it was written.

    Spark deals files to tasks by size, so a sorted table that is read again has lost its
    order; file names and row numbers still hold it. The number also tells equal rows apart.
    A table that isn't read straight from files is written first.
    """
    if docs._jdf.queryExecution().analyzed().getClass().getSimpleName() != "LogicalRelation":
        docs = materialize(docs, docs.sparkSession, "rows")
    placed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
                         F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("index"))
    part = F.regexp_extract("file", r"part-(\d+)[^/]*$", 1).try_cast("long")
    earlier = Window.orderBy(part, "file").rowsBetween(Window.unboundedPreceding, -1)
    files = placed.groupBy("file").agg(F.count("*").alias("rows"))
    files = files.select("file", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    return placed.join(F.broadcast(files), "file").select("row.*", (F.col("before") + F.col("index")).alias(place))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on any file system that Spark reads."""
    hpath, fs = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` in bytes.

    Without cost-based statistics the estimate of a filter, projection or grouped
    aggregate never assumes fewer rows than its input, so it bounds the true size.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def bounded_join(big: DataFrame, small: DataFrame, on, how: str = "inner",
                 byte_limit: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Join ``big`` with a side expected to be small (a dimension or an aggregate).

    The small side is broadcast only when its size is proven small: by the optimizer's
    estimate or, when that is larger, by the size of the side once written to the shared
    folder. Nothing stays cached, so a later call sees rows that landed meanwhile. Beyond
    ``byte_limit`` the join is left to a shuffle join, which adaptive execution can still
    convert or split for skew at run time.
    """
    if estimated_bytes(small) > byte_limit:
        small = materialize(small, big.sparkSession, "join-side")
    joined = big.join(F.broadcast(small) if estimated_bytes(small) <= byte_limit else small, on, how)
    if how in ("left_semi", "semi", "leftsemi", "left_anti", "anti", "leftanti"):
        # Keep the big side's column order (a join on names moves the keys first).
        joined = joined.select(*big.columns)
    return joined


def by_shuffle(left: DataFrame, right: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join two tables that both grow with the data, such as the days of all series.

    Spark estimates a table by the size of its compressed files and overlooks that exploding
    multiplies its rows. It may thus take millions of rows for few and collect them on the
    driver to broadcast them. Here both sides are always shuffled.
    """
    return left.join(right.hint("merge"), on, how)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors (Python UDF and pandas stages).

    The package is zipped once per application into a staging file on the driver and
    added with ``addPyFile``; Spark serves that file to every executor, so no executor
    reads a driver-local path. The session may be started from any directory.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED or spark.conf.get("cosecha.package.shipped", "false") == "true":
        return
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="cosecha-pkg-"), "cosecha.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
    spark.conf.set("cosecha.package.shipped", "true")


def spread_groups(df: DataFrame, keys) -> DataFrame:
    """Hash-partition ``df`` on ``keys`` into ``spark.sql.shuffle.partitions`` parts, or into
    four per core if that is more, so that no core is left with many more fits than others.

    Used before grouped pandas stages whose groups are small in bytes but costly to fit:
    adaptive execution would otherwise coalesce them into a few partitions and run the
    fits serially. The following grouping on the same keys needs no further shuffle.
    """
    session = df.sparkSession
    n = max(int(session.conf.get("spark.sql.shuffle.partitions")), 4 * session.sparkContext.defaultParallelism)
    return df.repartition(n, *keys)


# Tables written earlier in this application, by (application, name, key).
_STORED: dict[tuple, tuple[str, object]] = {}


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def source_version(spark: SparkSession, paths) -> tuple:
    """A version stamp of input files or folders: total bytes, file count and latest
    modification time of each path (None for a missing path)."""
    out = []
    for path in paths:
        hpath, fs = _fs_path(spark, path)
        if not fs.exists(hpath):
            out.append((path, None))
            continue
        summary = fs.getContentSummary(hpath)
        stamp = fs.getFileStatus(hpath).getModificationTime()
        out.append((path, int(summary.getLength()), int(summary.getFileCount()), int(stamp)))
    return tuple(out)


def stored(spark: SparkSession, name: str, key: tuple, build) -> DataFrame:
    """Write ``build()`` once per application and input version, and reuse it after.

    ``key`` must identify the inputs and parameters (see :func:`source_version`). Later
    calls with the same key read the written table from the shared folder instead of
    recomputing it; a table whose folder has disappeared is rebuilt.
    """
    slot = (spark.sparkContext.applicationId, name, key)
    if slot in _STORED:
        path, schema = _STORED[slot]
        hpath, fs = _fs_path(spark, os.path.join(path, "_SUCCESS"))
        if fs.exists(hpath):
            return spark.read.schema(schema).parquet(path)
    df = build()
    path = work_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    _STORED[slot] = (path, df.schema)
    return spark.read.schema(df.schema).parquet(path)
