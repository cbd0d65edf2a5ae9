"""Tables written once and read by several later steps, and small helpers that the text jobs share."""

from __future__ import annotations

import ctypes
import functools
import os
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_sent_to: set[str] = set()


def send_package(spark: SparkSession) -> None:
    """Makes this package importable in the session's Python workers, installed there or not."""
    context = spark.sparkContext
    if context.applicationId not in _sent_to:
        _sent_to.add(context.applicationId)
        package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        archive = os.path.join(tempfile.mkdtemp(prefix="outagekit-"), "outagekit")
        context.addPyFile(shutil.make_archive(archive, "zip", os.path.dirname(package), os.path.basename(package)))


def releasing(function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """`function` for `mapInArrow`, giving memory back after each task; workers live on between tasks."""

    @functools.wraps(function)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # of the GNU C library
            trim(0)

    return run


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and all executors see: `spark.checkpoint.dir`. Without that setting, a session on
    a single machine gets a new temporary folder; on a cluster, executors would write where others can't read."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        folder = tempfile.mkdtemp(prefix="outagekit-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes `df` to the shared folder and returns the written table. Later steps read files instead of
    computing `df` again, and a lost executor costs only the tasks it was running."""
    path = f"{shared_folder(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_and_bytes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The two columns that text jobs read, as `id` long and `body` binary (UTF-8); other columns of `docs`
    are pruned, so their names never clash."""
    send_package(docs.sparkSession)
    return docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("body"))


def portions(texts: Iterable[bytes | None], limit: int) -> Iterator[list[bytes]]:
    """Consecutive runs of texts (null: empty) of about `limit` bytes, to bound what one array step holds."""
    run: list[bytes] = []
    size = 0
    for text in texts:
        text = text or b""
        if run and size + len(text) > limit:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run
