"""Output locations.

Jobs that write take an explicit folder. When none is given they use the
session setting ``outagekit.output.dir``, else a folder beside the session's
checkpoint directory, else one in the SQL warehouse: all places a cluster
shares between its machines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "outagekit.output.dir"


def join_path(root: str, *parts: str) -> str:
    """Join path parts with '/', keeping URI schemes such as ``s3a://``."""
    return "/".join([root.rstrip("/"), *[p.strip("/") for p in parts]])


def output_root(spark: SparkSession) -> str:
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured
    checkpoint = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint:
        return join_path(checkpoint, "outagekit")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # setCheckpointDir adds a folder per application; stay beside it so
        # later runs find and replace the same output.
        return join_path(current.rstrip("/").rsplit("/", 1)[0], "outagekit")
    return join_path(spark.conf.get("spark.sql.warehouse.dir"), "outagekit")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and return the
    written table, so later steps start from the files instead of
    recomputing ``df``'s lineage."""
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return df.sparkSession.read.parquet(path)
