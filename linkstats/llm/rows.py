"""Shared input handling: every operator reads only the columns it names."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Hashable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkstats.session import fresh_dir

HASH_SPAN = 1 << 32
C_LIBRARY = ctypes.CDLL(None)


def only(df: DataFrame, **kinds: str) -> DataFrame:
    """The named columns cast to the given types. Any further column is left behind, so
    it can neither clash with a result column nor reach a model."""
    return df.select(*[df[name].cast(kind).alias(name) for name, kind in kinds.items()])


def id_hash(column: str) -> Column:
    """CRC-32 of an id's decimal text: a fixed, data-independent way to split rows."""
    return F.crc32(F.col(column).cast("string").cast("binary"))


def held_out(column: str = "doc_id") -> Column:
    """Rows kept back from every training set (a third of all ids; null ids count as such)."""
    return F.coalesce(id_hash(column) % 3 == 1, F.lit(True))


def sample_by_id(df: DataFrame, size: int, *columns: str) -> DataFrame:
    """About ``size`` rows, the same ones on every run: those whose salted hash of the id
    columns falls under a threshold. The count that sets the threshold covers all rows."""
    total = df.count()
    if total <= size:
        return df
    spread = F.xxhash64(*columns, F.lit("sample")).bitwiseAND(HASH_SPAN - 1)
    return df.where(spread < int(HASH_SPAN * size / total))


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back, which cuts its lineage and
    lets several later steps read it without computing it again."""
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def release_memory() -> None:
    """Return what a worker process has freed to the system: it lives on beside the next task's
    workers and the executor, and would otherwise keep its largest size."""
    pa.default_memory_pool().release_unused()
    if hasattr(C_LIBRARY, "malloc_trim"):
        C_LIBRARY.malloc_trim(0)


_kept: dict[Hashable, Any] = {}


def kept(build: Callable[..., Any], *inputs: Hashable) -> Any:
    """``build(*inputs)``, kept in the worker process from task to task. A process keeps the
    last result only, so that the memory of one step is there for the next."""
    if (build, inputs) not in _kept:
        _kept.clear()
        release_memory()
        _kept[build, inputs] = build(*inputs)
    return _kept[build, inputs]
