"""Sales CSV sources, backed by files or by a DataFrame of numbered lines."""

import re
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.sources import csv_records, files
from tillstar.sources.scratch import ScratchDir

# Spark percent-encodes file names but leaves plus signs unescaped.
_FILE_NAME_EXPR = "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"


@dataclass(frozen=True)
class CsvOptions:
    """Options for selecting sales files, parsing dates and partitioning the work.

    Files up to ``whole_file_bytes`` are parsed whole, and larger ones in blocks of lines; neither
    size affects the result. Malformed records are stored in parts of about ``part_bytes``.
    """

    file_pattern: str = "MOCK_DATA*.csv"
    date_format: str = "M/d/yyyy"
    lines_per_block: int = 16_384
    whole_file_bytes: int = 8 * 1024 * 1024
    part_bytes: int = 8 * 1024 * 1024

    @property
    def small_bytes(self) -> int:
        """The maximum size of a file parsed whole; its records never need multiple parts."""
        return min(self.whole_file_bytes, self.part_bytes)


class CsvSource(ABC):
    """A set of CSV files with the raw sales schema, each starting with a header."""

    def __init__(self, spark: SparkSession, options: CsvOptions):
        self.spark = spark
        self.options = options

    def records(self, scratch: ScratchDir) -> DataFrame:
        """Materialize the parsed records in ``scratch``; see :func:`csv_records.parse_records`."""
        return scratch.keep(
            csv_records.parse_records(self.cut(scratch), self.options.date_format)
        )

    def cut(self, scratch: ScratchDir) -> DataFrame:
        """Split the files that match the pattern into raw records."""
        small_files, large_file_lines = self._by_size(scratch)
        records = csv_records.split_files_into_records(small_files)
        if large_file_lines is None:
            return records
        sizes = self.options.lines_per_block, self.options.part_bytes
        return records.unionByName(
            csv_records.group_lines_into_records(large_file_lines, *sizes)
        )

    @abstractmethod
    def _by_size(self, scratch: ScratchDir) -> tuple[DataFrame, DataFrame | None]:
        """Return the full text of small files and the numbered lines of large files, if any."""


class CsvLines(CsvSource):
    """CSV files stored as rows of ``file_name``, ``line_no`` and ``line_text``."""

    def __init__(self, lines: DataFrame, options: CsvOptions = CsvOptions()):
        super().__init__(lines.sparkSession, options)
        self.lines = lines

    def _by_size(self, scratch: ScratchDir) -> tuple[DataFrame, DataFrame | None]:
        escaped_pattern = re.sub(r"[\\%_]", r"\\\g<0>", self.options.file_pattern)
        name_matches = F.col("file_name").like(
            escaped_pattern.replace("*", "%").replace("?", "_")
        )
        lines = self.lines.where(name_matches)
        sizes = lines.groupBy("file_name").agg(
            F.sum(F.octet_length("line_text") + 1).alias("size")
        )
        large_files = sizes.where(F.col("size") > self.options.small_bytes)
        if large_files.isEmpty():
            return _assemble_files(lines), None
        large_files = scratch.keep(large_files)
        small_df, large_df = (
            lines.join(large_files, "file_name", how) for how in ("anti", "semi")
        )
        return _assemble_files(small_df), large_df


class CsvFiles(CsvSource):
    """CSV files in one directory, given as the directory path or a list of file paths.

    Small files are parsed by the task that reads them, without a shuffle. Large files are read in
    parallel as input splits.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: str | Sequence[str],
        options: CsvOptions = CsvOptions(),
    ):
        super().__init__(spark, options)
        self.paths = [paths] if isinstance(paths, str) else list(paths)

    def _by_size(self, scratch: ScratchDir) -> tuple[DataFrame, DataFrame | None]:
        is_small = f"_metadata.file_size <= {self.options.small_bytes}"
        small_files = _prepare_whole_files(self._read(wholetext=True).where(is_small))
        large_files = self._read(wholetext=False).where(f"NOT {is_small}")
        return small_files, (
            None if large_files.isEmpty() else _add_line_numbers(large_files, scratch)
        )

    def _read(self, wholetext: bool) -> DataFrame:
        return self.spark.read.text(
            [files.escape_glob(path) for path in self.paths],
            wholetext=wholetext,
            lineSep="\n",
            pathGlobFilter=self.options.file_pattern,
        )


def _assemble_files(lines: DataFrame) -> DataFrame:
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text"))).alias(
        "lines"
    )
    text_expr = r"concat(array_join(lines.line_text, '\n'), '\n') AS text"
    lines_by_file = lines.groupBy("file_name").agg(sorted_lines)
    return lines_by_file.selectExpr("file_name", "lines.line_no AS line_nos", text_expr)


def _prepare_whole_files(raw_df: DataFrame) -> DataFrame:
    files_df = raw_df.selectExpr(
        _FILE_NAME_EXPR,
        r"IF(endswith(value, '\n'), value, concat(value, '\n')) AS text",
    )
    return files_df.selectExpr(
        "file_name",
        r"sequence(1, octet_length(text) - octet_length(replace(text, '\n'))) AS line_nos",
        "text",
    )


def _add_line_numbers(raw_df: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Number each file's lines by position in the input split plus the lines in earlier splits."""
    # Input splits can differ between scans, so materialize the lines to read them only once.
    lines = scratch.keep(
        raw_df.selectExpr(
            _FILE_NAME_EXPR,
            "_metadata.file_block_start AS range_start",
            "monotonically_increasing_id() AS serial",
            "value AS line_text",
        )
    )
    file_window = Window.partitionBy("file_name").orderBy("range_start")
    split_stats = (
        lines.groupBy("file_name", "range_start")
        .agg(F.count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .withColumn("last_line_no", F.sum("lines").over(file_window))
    )
    return lines.join(
        scratch.keep(split_stats), ["file_name", "range_start"]
    ).selectExpr(
        "file_name",
        "int(last_line_no - (last_serial - serial)) AS line_no",
        "line_text",
    )
