"""Writers that add output without touching what is already there."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: File operations that wait on the file system at the same time.
FILES_AT_ONCE = 16


def append_table(df: DataFrame, path: str, fmt: str = "json", files: int | None = 1) -> None:
    """Append ``df`` under ``path`` in format ``fmt`` as new files; earlier files stay.

    ``files`` sets how many files one call adds. ``repartition`` (not ``coalesce``) is
    used so the work before the write keeps its parallelism; ``None`` keeps the
    DataFrame's own partitioning. Spark's committer publishes the files only when the
    job succeeds, so a failed call leaves nothing visible.
    """
    out = df if files is None else df.repartition(files)
    out.write.mode("append").format(fmt).save(path)


def _hadoop_paths(spark: SparkSession) -> Callable:
    """Gives the file system and path object of a path; looks up what that takes once for all paths."""
    path_class = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    conf = spark.sparkContext._jsc.hadoopConfiguration()

    def located(path: str):
        p = path_class(path)
        return p.getFileSystem(conf), p

    return located


def _hadoop_fs(spark: SparkSession, path: str):
    return _hadoop_paths(spark)(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def publish_once(df: DataFrame, folder: str, file_name: str, fmt: str = "json") -> bool:
    """Write ``df`` as the single file ``folder/file_name`` unless it already exists.

    The data is first written to a hidden staging folder (a leading underscore keeps
    readers away from it), then its one part file is renamed into place. A rename either
    happens whole or not at all, so a stop at any point leaves either no file or the
    complete one, and a rerun finds the file and writes nothing. Returns True when this
    call published the file.
    """
    spark = df.sparkSession
    target = folder.rstrip("/") + "/" + file_name
    if path_exists(spark, target):
        return False
    staging = folder.rstrip("/") + f"/_staging-{uuid.uuid4().hex}"
    df.repartition(1).write.format(fmt).save(staging)
    fs, stage_path = _hadoop_fs(spark, staging)
    parts = [s.getPath() for s in fs.listStatus(stage_path) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    _, target_path = _hadoop_fs(spark, target)
    published = bool(fs.rename(parts[0], target_path))
    fs.delete(stage_path, True)
    return published


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run."""
    fs, p = _hadoop_fs(spark, path)
    fs.delete(p, True)


def publish_many(df: DataFrame, key: str, targets: dict[str, str], staging_root: str, fmt: str = "json") -> list[str]:
    """Write every group of ``df`` (by the string column ``key``) as one file, in one job,
    and move each file to its own target path (``targets[key value]``).

    Groups whose target already exists are skipped, and so are keys missing from
    ``targets``. The rows are written under a hidden staging folder partitioned by key;
    each group's single part file is then renamed into place, a metadata operation per
    file. Keys should be plain ASCII; Spark writes other characters %XX-escaped in the
    folder names, which are decoded here. Returns the keys this call published.
    """
    spark = df.sparkSession
    located = _hadoop_paths(spark)

    def missing(target: str) -> bool:
        fs, p = located(target)
        return not fs.exists(p)

    with ThreadPoolExecutor(FILES_AT_ONCE) as pool:
        todo = {k: t for (k, t), new in zip(targets.items(), pool.map(missing, targets.values()), strict=True) if new}
        if not todo:
            return []
        staging = staging_root.rstrip("/") + f"/_staging-{uuid.uuid4().hex}"
        wanted = df.join(F.broadcast(spark.createDataFrame([(k,) for k in todo], f"`{key}` string")), key, "left_semi")
        # A fixed number of tasks, as Spark would give many small files to a single one.
        tasks = min(len(todo), 4 * spark.sparkContext.defaultParallelism)
        wanted.repartition(tasks, key).write.partitionBy(key).format(fmt).save(staging)
        fs, stage_path = located(staging)

        def publish(folder) -> str | None:
            name = folder.getName()
            k = unquote(name.partition("=")[2])
            if "=" not in name or k not in todo:
                return None
            parts = [p for p in (s.getPath() for s in fs.listStatus(folder)) if p.getName().startswith("part-")]
            if len(parts) != 1:
                return None
            target = located(todo[k])[1]
            fs.mkdirs(target.getParent())
            return k if fs.rename(parts[0], target) else None

        folders = [status.getPath() for status in fs.listStatus(stage_path) if status.isDirectory()]
        published = [k for k in pool.map(publish, folders) if k is not None]
    fs.delete(stage_path, True)
    return published


def newest_complete(spark: SparkSession, root: str, name: str, below: int | None = None) -> int | None:
    """The highest n (under ``below``, if given) whose folder ``root/name=n`` was written to
    the end."""
    if not path_exists(spark, root):
        return None
    fs, p = _hadoop_fs(spark, root)
    found = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
    numbers = sorted((int(f.partition("=")[2]) for f in found if f.startswith(f"{name}=")), reverse=True)
    done = (n for n in numbers if (below is None or n < below) and path_exists(spark, f"{root}/{name}={n}/_SUCCESS"))
    return next(done, None)


def replace_table(df: DataFrame, root: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` in format ``fmt`` as the next version of the table in the folder ``root`` and
    return it.

    Readers of :func:`current_table` see the new version once it is complete, and the old
    one until then. Earlier versions stay; whoever owns the folder decides how long."""
    spark = df.sparkSession
    newest = newest_complete(spark, root, "version")
    version = 0 if newest is None else newest + 1
    while path_exists(spark, f"{root}/version={version}"):  # left by a run that was stopped
        version += 1
    df.write.format(fmt).save(f"{root}/version={version}")
    return current_table(spark, root, fmt)


def newest_version(spark: SparkSession, root: str) -> str:
    """The folder of the newest complete version."""
    return f"{root}/version={newest_complete(spark, root, 'version')}"


def current_table(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """The newest complete version of a table written by :func:`replace_table`."""
    return spark.read.format(fmt).load(newest_version(spark, root))
