"""What the corpus operators share: intermediate tables on shared storage and their input columns."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_local_folders: dict[str, str] = {}


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors reach, from ``spark.checkpoint.dir``.

    Only a local-mode session may leave it unset; it then gets a new temporary folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    context = spark.sparkContext
    if not context.master.startswith("local["):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    if context.applicationId not in _local_folders:
        _local_folders[context.applicationId] = tempfile.mkdtemp(prefix="corpus-tables-")
    return _local_folders[context.applicationId]


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of its own in the shared folder; it is made by whoever writes to it."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a table in the shared folder and read it back.

    This cuts the lineage: a lost executor costs the tasks it ran since, not the whole job.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def texts(documents: DataFrame) -> DataFrame:
    """doc_id and the UTF-8 bytes of text (null: empty); other columns are left unread."""
    return documents.select(
        documents["doc_id"].cast("long").alias("doc_id"),
        F.coalesce(documents["text"], F.lit("")).cast("binary").alias("text"),
    )
