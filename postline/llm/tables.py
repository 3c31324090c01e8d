"""The training-data tables, tokenizer files and shared storage that operators use."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from postline.plans.tables import table_path
from postline.plans.workspace import work_root


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "labels"))


def benchmark(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "benchmark"))


def embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "embeddings"))


def conversations(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "conversations"))


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


#: Parquet looks at what it has buffered only after 100 rows, which may be a gigabyte where a row holds megabytes.
LARGE_ROWS = {"parquet.page.size.row.check.min": "1", "parquet.block.size": str(4 << 20)}


def stored(df: DataFrame, name: str, large_rows: bool = False) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps then start from files that outlive any executor instead of
    computing their input again.  ``large_rows`` is for rows of megabytes: few
    of them are then held at a time, both in writing and in reading.
    """
    path = f"{work_root(df.sparkSession)}/llm/{name}-{uuid.uuid4().hex}"
    df.write.options(compression="zstd", **(LARGE_ROWS if large_rows else {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
