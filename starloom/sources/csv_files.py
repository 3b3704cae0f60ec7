"""Delimited text files that round-trip without data loss.

Spark's defaults trim whitespace, escape with backslashes, truncate timestamps to milliseconds and
conflate nulls with empty strings. :class:`CsvFormat` configures readers and writers consistently.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from starloom.operators.spread import repartition_unsplittable_files
from starloom.storage.files import escape_glob

# The reader maps an unquoted empty field to the null marker, and the marker to null. Using a
# marker that appears in no file preserves quoted empty fields as empty strings.
_UNUSED_NULL_MARKER = uuid4().hex


@dataclass(frozen=True)
class CsvFormat:
    """Delimiter and quoting options for CSV files. Embedded quotes are escaped by doubling.

    With ``keep_empty``, ``""`` is an empty string and an unquoted empty field is null; otherwise
    both are null. ``multiline`` allows line breaks inside quotes, but limits reads to one task per
    file. Files with a header may use any line ending; headerless files must use ``line_ending``.
    """

    separator: str = ","
    header: bool = True
    quote_all: bool = False
    keep_empty: bool = False
    multiline: bool = True
    line_ending: str = "\n"

    def read(
        self, spark: SparkSession, paths: str | list[str], schema: StructType | str
    ) -> DataFrame:
        """Read ``paths`` recursively, applying ``schema`` by position. Fail on malformed rows."""
        return self._reader(spark).csv(paths, schema, mode="FAILFAST")

    def read_undeclared(
        self, spark: SparkSession, paths: str | list[str], infer_types: bool = False
    ) -> DataFrame:
        """Read columns as strings, or infer the schema in an extra pass with timestamps in UTC."""
        return (
            self._reader(spark)
            .option("timeZone", "UTC")
            .csv(paths, inferSchema=infer_types)
        )

    def read_gzip(
        self, spark: SparkSession, prefix: str, schema: StructType | str
    ) -> DataFrame:
        """Read every ``.gz`` file whose path starts with ``prefix``.

        Gzip is not splittable, so each file is read by a single task. If there are fewer files
        than cores, the rows are repartitioned immediately after reading.
        """
        reader = self._reader(spark).option("pathGlobFilter", "*.gz")
        return repartition_unsplittable_files(
            reader.csv(f"{escape_glob(prefix)}*", schema, mode="FAILFAST")
        )

    def write(
        self,
        df: DataFrame,
        path: str,
        compression: str | None = None,
        partition_by: Sequence[str] = (),
        **options: str,
    ) -> None:
        """Overwrite the directory ``path``, writing one file per task and partition."""
        df.write.partitionBy(*partition_by).options(
            **self._dialect(), **options
        ).options(
            lineSep=self.line_ending,
            quoteAll=self.quote_all,
            timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
            timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
        ).csv(
            path, "overwrite", compression
        )

    def export(self, df: DataFrame, path: str) -> DataFrame:
        """Write ``df`` and return it as read back from the files."""
        self.write(df, path)
        return self.read(df.sparkSession, path, df.schema)

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        # By default, the parser detects the line separator from the first line break it sees.
        # Without a header, that line break may be inside a value.
        needs_line_sep = self.multiline and not self.header
        line_sep_options = {"lineSep": self.line_ending} if needs_line_sep else {}
        return spark.read.options(**self._dialect(), **line_sep_options).options(
            multiLine=self.multiline,
            nullValue=_UNUSED_NULL_MARKER if self.keep_empty else "",
            recursiveFileLookup=True,
        )

    def _dialect(self) -> dict[str, str | bool]:
        return {
            "sep": self.separator,
            "header": self.header,
            "escape": '"',
            "charToEscapeQuoteEscaping": '"',
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
