"""Parse the text fields of meter exports into readings and report rejected lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    bit_xor,
    coalesce,
    col,
    concat,
    lit,
    replace,
    size,
    when,
    xxhash64,
)

from sunledger.functions import clock, evaluate_once
from sunledger.functions.text import parse_finite_number, strip
from sunledger.operators.packing import pack_rows, unpack_rows
from sunledger.sources.exports import with_parsed_fields
from sunledger.sources.folders import materialize

# Formats of the start date (dd.mm.yyyy) and the start time (h:m:s) in an export.
DATE_PATTERN = r"^\d{2}\.\d{2}\.\d{4}"
TIME_PATTERN = r"^\d{1,2}:\d{1,2}:\d{1,2}"

_TEXT_COLUMNS = ("date_text", "time_text", "value_text")
# Fast path for nearly all lines: three well-formed fields, a finite value and nothing to strip.
_ORDINARY_FIELDS = r"^\d\d\.\d\d\.\d{4};\d\d:\d\d:\d\d;-?\d{1,15}+[.,]?+\d{0,15}+\z"


def _strip_fields(df: DataFrame) -> DataFrame:
    return df.withColumns({name: strip(name) for name in _TEXT_COLUMNS})


def _has_date() -> Column:
    return col("date_text").rlike(DATE_PATTERN)


def _with_parsed_values(df: DataFrame) -> DataFrame:
    """Strip the fields and add ``ts`` and ``kwh``, each null where its text is invalid.

    A single regex match validates a typical line. Only the others are checked field by field.
    """
    day, time, value = map(col, _TEXT_COLUMNS)
    fields = concat(day, lit(";"), time, lit(";"), value)
    is_ordinary = col("is_ordinary")
    stripped = df.withColumn("is_ordinary", fields.rlike(_ORDINARY_FIELDS)).withColumns(
        {
            name: when(is_ordinary, col(name)).otherwise(strip(name))
            for name in _TEXT_COLUMNS
        }
    )
    timestamp = clock.try_build_timestamp(
        day.substr(7, 4), day.substr(4, 2), day.substr(1, 2), time
    )
    is_well_formed = is_ordinary | (
        day.rlike(DATE_PATTERN + r"\z") & time.rlike(TIME_PATTERN + r"\z")
    )
    number_text = replace(value, lit(","), lit("."))
    kwh = when(is_ordinary, number_text.try_cast("double")).otherwise(
        parse_finite_number(number_text)
    )
    parsed = stripped.select(
        "*", evaluate_once(ts=when(is_well_formed, timestamp), kwh=kwh)
    )
    return parsed.drop("is_ordinary")


def filter_dated_rows(df: DataFrame) -> DataFrame:
    """Strip the fields and drop rows without a date: repeated headers, footers and blank lines."""
    return _strip_fields(df).filter(_has_date())


def parse_valid_rows(df: DataFrame) -> DataFrame:
    """Return rows with a valid timestamp and a finite value: ``file_name, line_no, ts, kwh``."""
    parsed = _with_parsed_values(df).select("file_name", "line_no", "ts", "kwh")
    return parsed.filter(col("ts").isNotNull() & col("kwh").isNotNull())


def _checksum() -> Column:
    return bit_xor(xxhash64("line_no", "line_text")).alias("checksum")


def file_checksums(lines: DataFrame) -> DataFrame:
    """Return each file's ``checksum`` and any ``error``, without parsing its lines."""
    partial_aggs = lines.groupBy("file_name", "error").agg(_checksum())
    return partial_aggs.groupBy("file_name").agg(*_file_aggregates())


def _file_aggregates() -> list[Column]:
    return [bit_xor("checksum").alias("checksum"), F.min("error").alias("error")]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``ts`` and ``kwh`` to every line. ``ts`` is null unless the line is a valid reading."""
    has_reading = (col("line_no") != 1) & col("kwh").isNotNull()
    parsed = _with_parsed_values(with_parsed_fields(lines))
    return parsed.select(
        *lines.columns, when(has_reading, col("ts")).alias("ts"), "kwh"
    )


def pack_file_readings(lines: DataFrame) -> DataFrame:
    """Pack readings, deduplicated by ``file_name`` and timestamp, keeping the first valid line.

    Each pack has the ``checksum`` of its lines. Lines without a reading, and each ``error``, form
    packs with a null timestamp, so a single scan yields a file's readings, checksum and errors.
    """
    keys = ["file_name", "error"]
    return pack_rows(parse_lines(lines), keys, _checksum(), kwh="min_by(kwh, line_no)")


def summarize_files(packs: DataFrame) -> DataFrame:
    """Summarize the output of :func:`pack_file_readings` per file.

    Returns ``n_readings, first_ts, last_ts, checksum, error``.
    """
    # min() on a string column forces a sort-based aggregation, so pre-aggregate the packs first.
    partial_aggs = packs.groupBy("file_name", "error").agg(
        F.sum(size(array_compact("kwh"))).alias("n_readings"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        bit_xor("checksum").alias("checksum"),
    )
    return partial_aggs.groupBy("file_name").agg(
        F.sum("n_readings").alias("n_readings"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        *_file_aggregates(),
    )


def rejected_lines(df: DataFrame) -> DataFrame:
    """Return every rejected row with its ``line_text`` and the first ``reason`` that applies."""
    packed_counts = pack_rows(
        parse_valid_rows(df), ["file_name"], first_line="min(line_no)", n="count(*)"
    )
    # Duplicate timestamps are rare, so they can usually be broadcast to avoid shuffling the text.
    duplicates = materialize(unpack_rows(packed_counts).filter(col("n") > 1))
    reason = (
        when(~coalesce(_has_date(), lit(False)), "no_date")
        .when(col("ts").isNull(), "bad_timestamp")
        .when(col("kwh").isNull(), "bad_value")
        .when(col("line_no") > col("first_line"), "duplicate")
    )
    return (
        _with_parsed_values(df)
        .join(duplicates, ["file_name", "ts"], "left")
        .select("file_name", "line_no", reason.alias("reason"), "line_text")
        .filter(col("reason").isNotNull())
    )
