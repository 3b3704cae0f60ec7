"""Input tables: Parquet datasets named ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.storage.files import escape_glob
from starloom.streaming.files import build_file_stream_reader


@dataclass(frozen=True)
class InputTable:
    """A table's name and DDL schema. Declaring the schema avoids a schema inference job."""

    name: str
    columns: str

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns from ``df`` by name and cast them to their declared types."""
        return df.select(
            *[df[field.name].cast(field.dataType) for field in self.schema]
        )

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.columns).parquet(self.path(data_dir))

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table as a stream that picks up newly added files."""
        # A file stream source needs a directory or a glob. The glob also matches a single file.
        pattern = f"{escape_glob(data_dir)}/{{{self.name}.parquet}}"
        return build_file_stream_reader(spark).schema(self.columns).parquet(pattern)
