"""Restore raw files from archive tables so that a past load can be replayed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    concat_ws,
    encode,
    lit,
    when,
)

from sunledger.session import run_concurrently
from sunledger.sources.files import INVALID_NAME_PATTERN, write_files
from sunledger.sources.folders import exists
from sunledger.sources.inputs import Inputs

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def restore_inputs(archive: Inputs, folder: str, irradiance: bool = True) -> Inputs:
    """Restore the site catalog, export files and irradiance files to a new input folder.

    If ``archive`` already contains raw export files, it is returned unchanged.
    """
    if exists(archive.spark, archive.export_folder):
        return archive
    restored = Inputs(archive.spark, folder)
    files_df = archive.table("export_files")
    lines_df = archive.table("export_lines")
    actions = [
        lambda: archive.sites().write.parquet(f"{folder}/sites.parquet"),
        lambda: restore_exports(files_df, lines_df, restored.export_folder),
    ]
    if irradiance:
        irradiance_df = archive.irradiance_lines()
        actions.append(
            lambda: restore_irradiance(irradiance_df, restored.irradiance_folder)
        )
    run_concurrently(archive.spark, *actions)
    return restored


def restore_exports(files_df: DataFrame, lines_df: DataFrame, folder: str) -> DataFrame:
    """Write each export file in its original encoding and return a listing of the files written.

    Lines are written unchanged, and a file with no lines is written as a zero-byte file. If line 1
    is missing from the archive, a blank line is written as a placeholder.
    """
    files_df = files_df.select("file_name", "file_encoding")
    bom = when(col("file_encoding") == "utf-8-bom", BYTE_ORDER_MARK)
    prefix = concat_ws("", bom, when(col("line_no") > 1, "\n")).cast("binary")
    chunks_df = lines_df.join(files_df, "file_name").select(
        "file_name",
        "line_no",
        prefix.alias("head"),
        _encode_text(_line_with_newline()).alias("content"),
    )
    sentinels_df = files_df.select("file_name", lit(None), lit(b""), lit(b""))
    return write_files(
        chunks_df.union(sentinels_df),
        [asc_nulls_last("line_no")],
        folder,
        INVALID_NAME_PATTERN,
    )


def restore_irradiance(lines_df: DataFrame, folder: str) -> DataFrame:
    """Write each location's lines to ``<location_id>.csv`` and return a listing of those files."""
    chunks_df = lines_df.filter(col("line_no").isNotNull()).withColumns(
        {
            "file_name": concat("location_id", lit(".csv")),
            "content": _line_with_newline().cast("binary"),
        }
    )
    return write_files(chunks_df, ["line_no"], folder)


def _line_with_newline() -> Column:
    return concat("line_text", lit("\n"))


def _encode_text(text: Column) -> Column:
    """Encode text in its file's encoding, falling back to UTF-8 if Latin-1 would lose data."""
    use_latin_1 = (col("file_encoding") == "latin-1") & ~text.rlike(r"[^\x00-\xFF]")
    return when(use_latin_1, encode(text, "ISO-8859-1")).otherwise(text.cast("binary"))
