"""Read raw meter exports from a folder of CSV files or from archive tables."""

from abc import ABC, abstractmethod
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    from_csv,
    inline,
    lit,
    split,
    struct,
    transform,
    when,
)

from sunledger.session import task_count
from sunledger.sources.listing import list_folder
from sunledger.sources.text_files import (
    TASK_BYTES,
    read_complete_files,
    read_lines,
    with_null_error_column,
)

# 1-based positions of the required fields: start date, start time and energy. Header names
# vary with the encoding, so they are ignored.
FIELD_POSITIONS = {"date_text": 4, "time_text": 5, "value_text": 10}
CSV_DIALECT = {"sep": ";", "quote": '"', "escape": '"'}

_FIELD_NAMES = {position: name for name, position in FIELD_POSITIONS.items()}
EXPORT_SCHEMA = ", ".join(
    f"{_FIELD_NAMES.get(position, f'unused_{position}')} string"
    for position in range(1, max(_FIELD_NAMES) + 1)
)

# Used for change detection: a file is assumed unchanged while these match. Null for archives.
FILE_STATE_COLUMNS = ["n_bytes", "modified_ns"]


@dataclass(frozen=True)
class Exports(ABC):
    """A set of export files, listed in ``files`` as ``file_name, n_bytes, modified_ns``."""

    files: DataFrame

    @property
    @abstractmethod
    def lines(self) -> DataFrame:
        """Raw lines as ``file_name, line_no, line_text``, plus an ``error`` row per failed read."""

    @property
    def rows(self) -> DataFrame:
        """Parsed non-header lines as ``file_name, line_no, date_text, time_text, value_text``."""
        return parse_data_lines(self.lines).select(
            "file_name", "line_no", *FIELD_POSITIONS
        )

    def task_count(self) -> int | None:
        """Return the number of tasks needed for the data volume, or ``None`` for small inputs."""
        return task_count(self.lines)

    def only(self, file_names_df: DataFrame) -> Self:
        """Filter to the given ``file_name`` values. Other files are never opened or parsed."""
        return replace(self, files=_filter_by_file_name(self.files, file_names_df))

    def numbered(self) -> "Exports":
        """Return the exports with exact line numbers, dropping lines of partially readable files.

        Loads skip this pass because they only need line order and validate files afterwards.
        """
        return self


@dataclass(frozen=True)
class ExportTable(Exports):
    """Exports backed by a table with one row per line."""

    table: DataFrame

    @property
    def lines(self) -> DataFrame:
        return self.table

    def only(self, file_names_df: DataFrame) -> Self:
        return replace(
            super().only(file_names_df),
            table=_filter_by_file_name(self.table, file_names_df),
        )


@dataclass(frozen=True)
class ExportFolder(Exports):
    """Exports backed by a folder listing. Files may be any mix of UTF-8 and Latin-1."""

    folder: str

    @cached_property
    def lines(self) -> DataFrame:
        return read_lines(self.files, self.folder)

    def task_count(self) -> int | None:
        return (self.files.agg(F.sum("n_bytes")).first()[0] or 0) // TASK_BYTES or None

    def numbered(self) -> Exports:
        return ExportTable(self.files, read_complete_files(self.lines))


def _filter_by_file_name(df: DataFrame, file_names_df: DataFrame) -> DataFrame:
    return df.join(file_names_df.select("file_name"), "file_name", "left_semi")


def scan_folder(spark: SparkSession, folder: str, every_file: bool = False) -> Exports:
    """Scan a folder non-recursively for CSV files, or for all files if ``every_file`` is set."""
    files_df = list_folder(spark, folder)
    return ExportFolder(
        files_df if every_file else files_df.filter(is_export()), folder
    )


def scan_archive(files_df: DataFrame, lines_df: DataFrame) -> Exports:
    """Return the exports stored in the ``export_files`` and ``export_lines`` tables."""
    null_state_cols = (
        lit(None).cast("long").alias(name) for name in FILE_STATE_COLUMNS
    )
    return ExportTable(
        files_df.select("file_name", *null_state_cols), with_null_error_column(lines_df)
    )


def is_export() -> Column:
    """Return a predicate that checks ``file_name`` for a case-insensitive ``.csv`` extension."""
    return col("file_name").rlike(r"(?i)\.csv\z")


def parse_data_lines(lines_df: DataFrame) -> DataFrame:
    """Drop header lines and add the parsed date, time and value columns."""
    return with_parsed_fields(lines_df.filter(col("line_no") != 1))


def with_parsed_fields(lines_df: DataFrame) -> DataFrame:
    """Add the date, time and value columns parsed from ``line_text``, keeping all rows."""
    separator = CSV_DIALECT["sep"]
    max_position = max(_FIELD_NAMES)
    padded_line = concat("line_text", lit(separator * max_position))
    split_fields = transform(
        array(split(padded_line, separator, max_position + 1)),
        lambda parts: struct(
            *(parts[pos - 1].alias(name) for pos, name in _FIELD_NAMES.items())
        ),
    )
    csv_fields = transform(
        array(from_csv("line_text", EXPORT_SCHEMA, CSV_DIALECT)),
        lambda row: struct(
            *(concat_ws("", row[name]).alias(name) for name in FIELD_POSITIONS)
        ),
    )
    # Only lines containing quotes need the CSV parser, which is several times slower.
    is_quoted = col("line_text").contains(CSV_DIALECT["quote"])
    fields = when(is_quoted, csv_fields).otherwise(split_fields)
    # Use a generator so each line is split once instead of again for every filter on a field.
    return lines_df.select("*", inline(fields))
