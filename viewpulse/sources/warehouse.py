"""The star-schema warehouse as four Parquet tables that loads append to.

Each load appends its new rows to a folder of its own under the table
(``<root>/<table>/<load id>/``); a table is the union of those folders and,
optionally, a read-only ``base`` table of the same name (for example the
warehouse as it stood before this store took over).  Appends are atomic per
Spark job, loads never update a row, and they write dimensions before
facts, so a rerun of an interrupted load only adds what is still missing.
``replace`` puts new rows in place of a whole table in one step: readers see
the old rows or the new ones, and later loads add to the new ones.
This assumes one loader at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from viewpulse import schemas
from viewpulse.sources.tables import path_exists, read_if_present, table_path
from viewpulse.sources.versioned import VersionedTable

WAREHOUSE_SCHEMAS = {name: schemas.TABLES[name] for name in schemas.WAREHOUSE_TABLES}


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base

    def _replaced(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/replaced/{name}", WAREHOUSE_SCHEMAS[name])

    def _version(self, name: str) -> str | None:
        """The version that replaced the table last; None if it never was replaced."""
        replaced = self._replaced(name)
        return replaced.version() if path_exists(self.spark, replaced.root) else None

    def _loads(self, name: str) -> str:
        """The folder of the loads since the table was last replaced."""
        version = self._version(name)
        return f"{self.root}/{name}" if version is None else f"{self.root}/since/{name}/{version}"

    def create(self) -> None:
        """Create the four tables with their declared schemas if missing."""
        for name, schema in WAREHOUSE_SCHEMAS.items():
            if read_if_present(self.spark, f"{self._loads(name)}/*", schema) is None:
                empty = self.spark.createDataFrame([], schema)
                empty.write.mode("errorifexists").parquet(f"{self._loads(name)}/created")

    def read(self, name: str) -> DataFrame:
        schema = WAREHOUSE_SCHEMAS[name]
        parts = [read_if_present(self.spark, f"{self._loads(name)}/*", schema)]
        if self._version(name) is not None:
            parts.append(self._replaced(name).read())
        elif self.base is not None:
            parts.append(read_if_present(self.spark, table_path(self.base, name), schema))
        found = [p for p in parts if p is not None]
        if not found:
            return self.spark.createDataFrame([], schema)
        table = found[0]
        for part in found[1:]:
            table = table.unionByName(part)
        return table

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append ``rows`` as one new load; returns the rows read back."""
        schema = WAREHOUSE_SCHEMAS[name]
        path = f"{self._loads(name)}/load-{uuid.uuid4().hex[:12]}"
        rows.select(*schema.fieldNames()).write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(schema).parquet(path)

    def replace(self, name: str, rows: DataFrame) -> None:
        """Put ``rows`` in place of the whole table; they may come from the table itself."""
        self._replaced(name).write(rows.select(*WAREHOUSE_SCHEMAS[name].fieldNames()))
