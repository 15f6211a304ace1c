"""Raw tables, read as Parquet with their declared schemas.

Declaring the schema keeps the plan independent of what a file happens to
infer, and lets Catalyst push filters and column pruning into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ringside.schema import DECLARED


def table_path(data_dir: str, name: str) -> str:
    """Location of one table under a data folder (a single file or a folder)."""
    return os.path.join(data_dir, f"{name}.parquet")


def table_glob(data_dir: str, name: str) -> str:
    """A glob matching one table, for the streaming file source.

    The file source needs a folder or a glob; a glob that matches exactly the
    table's path accepts both a single Parquet file and a folder of them.
    """
    return os.path.join(data_dir, f"{name}.parque[t]")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; tables with a declared schema are read with it."""
    reader = spark.read
    schema = DECLARED.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))
