"""Reading the stored tables of a data root with their declared schemas.

A data root is a folder holding one Parquet table per name, as
``<root>/<name>.parquet`` (a file or a folder of part files).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from viewpulse import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is anything at ``path``, in whatever store it names."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(found)


def read_if_present(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is no such path.

    Any other failure is raised: a store that can't be listed just now is
    not an empty table.
    """
    try:
        found = spark.read.schema(schema).parquet(path)
        found.schema  # resolves the path
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return found
