"""Parse each location's hourly irradiance file and aggregate it by day, month and year."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    get,
    lit,
    min_by,
    regexp_extract,
    split,
    struct,
    transform,
    try_element_at,
    when,
    year,
)

from sunledger.conventions import FULL_DAY_MIN_SAMPLES
from sunledger.functions import clock, evaluate_once
from sunledger.functions.numbers import stable_sum
from sunledger.functions.text import parse_finite_number, strip
from sunledger.operators.periods import fill_months, fill_years
from sunledger.sources.folders import materialize

# Prefixes that identify the header line, the value column and a sample line (yyyyMMdd:HHmm).
HEADER_PREFIX = "time,"
VALUE_PREFIX = "G("
SAMPLE_PATTERN = r"^\d{8}:\d{4},"

WH_PER_KWH = 1000

# Maximum absolute value in degrees for each coordinate, keyed by its label in the file preamble.
COORDINATE_LIMITS = {"Latitude": 90, "Longitude": 180}


def _strip_lines(lines: DataFrame, *extra_cols: Column) -> DataFrame:
    return lines.select(
        "location_id", "line_no", *extra_cols, evaluate_once(text=strip("line_text"))
    )


def _is_sample() -> Column:
    return col("text").rlike(SAMPLE_PATTERN)


def _parse_timestamp() -> Column:
    text = col("text")
    time = concat(text.substr(10, 2), lit(":"), text.substr(12, 2))
    return clock.try_build_timestamp(
        text.substr(1, 4), text.substr(5, 2), text.substr(7, 2), time
    )


def detect_file_formats(lines: DataFrame) -> DataFrame:
    """Detect the format of each file in a single pass.

    Returns ``status, header_line, value_column, value_position, error`` per file. A file is
    ``unreadable`` if any of its rows has an ``error``.
    """
    error = col("error") if "error" in lines.columns else lit(None).cast("string")
    is_header = col("text").startswith(HEADER_PREFIX)
    has_invalid_timestamp = _parse_timestamp().isNull() & _is_sample()
    # Pre-aggregate non-header lines to one row per file before aggregating the header text.
    line_stats = (
        _strip_lines(lines, error.alias("error"))
        .groupBy("location_id", "error", when(is_header, col("text")).alias("header"))
        .agg(
            F.min(when(is_header, col("line_no"))).alias("header_line"),
            F.max(when(has_invalid_timestamp, col("line_no"))).alias("last_impossible"),
        )
    )
    files = line_stats.groupBy("location_id").agg(
        F.min("header_line").alias("header_line"),
        transform(split(min_by("header", "header_line"), ","), strip).alias("names"),
        F.max("last_impossible").alias("last_impossible"),
        F.min("error").alias("error"),
    )
    value_column = get(F.filter("names", lambda name: name.startswith(VALUE_PREFIX)), 0)
    status = (
        when(col("error").isNotNull(), "unreadable")
        .when(col("header_line").isNull(), "no_header")
        .when(value_column.isNull(), "no_value_column")
        .when(col("last_impossible") > col("header_line"), "bad_timestamp")
        .otherwise("ok")
    )
    return files.select(
        "location_id",
        status.alias("status"),
        "header_line",
        value_column.alias("value_column"),
        array_position("names", value_column).cast("int").alias("value_position"),
        "error",
    )


def parse_samples(lines: DataFrame, formats: DataFrame) -> DataFrame:
    """Parse the raw samples of all valid files into ``location_id, line_no, ts, irr_wm2``."""
    valid_formats = formats.filter(col("status") == "ok").drop("error")
    field = try_element_at(split("text", ","), col("value_position"))
    parsed = evaluate_once(ts=_parse_timestamp(), irr_wm2=parse_finite_number("field"))
    return (
        _strip_lines(lines)
        .filter(_is_sample())
        .join(valid_formats, "location_id")
        .filter(col("line_no") > col("header_line"))
        .withColumn("field", strip(field))
        .select("location_id", "line_no", parsed)
    )


def with_energy(samples: DataFrame) -> DataFrame:
    """Clip negative irradiance to 0 and add the hourly energy ``kwh_m2``, preserving nulls."""
    clipped = when(col("irr_wm2") <= 0, 0.0).otherwise(col("irr_wm2"))
    return samples.withColumns({"irr_wm2": clipped, "kwh_m2": clipped / WH_PER_KWH})


def load_hourly_samples(lines: DataFrame) -> DataFrame:
    """Return the hourly samples used by all irradiance totals, keeping duplicate timestamps."""
    return with_energy(parse_samples(lines, materialize(detect_file_formats(lines))))


def validate_files(lines: DataFrame) -> DataFrame:
    """Return each file's status and, for valid files, its data quality counts."""
    formats = materialize(detect_file_formats(lines))
    irradiance = col("irr_wm2")
    counts = (
        parse_samples(lines, formats)
        .groupBy("location_id")
        .agg(
            F.count("*").alias("n_samples"),
            count_if(irradiance.isNull()).alias("n_unreadable"),
            count_if(irradiance < 0).alias("n_negative"),
            (F.count("*") - count_distinct("ts")).alias("n_repeated"),
        )
    )
    count_cols = [
        when(col("status") == "ok", coalesce(name, lit(0))).alias(name)
        for name in counts.columns[1:]
    ]
    report = formats.join(counts, "location_id", "left")
    return report.select("location_id", "status", "value_column", *count_cols)


def require_usable(report: DataFrame) -> None:
    """Raise ``ValueError`` if any file in a :func:`validate_files` report is not ``ok``."""
    unusable = report.filter(col("status") != "ok")
    count, example = unusable.agg(
        F.count("*"), F.min(struct("location_id", "status"))
    ).first()
    if count:
        raise ValueError(
            f"{count} unusable irradiance file(s), such as {example.location_id}: {example.status}"
        )


def daily_irradiance(samples: DataFrame) -> DataFrame:
    """Return ``sun`` in kWh/m² per location and ``reading_date``.

    Days with fewer than ``FULL_DAY_MIN_SAMPLES`` non-null samples are dropped.
    """
    return (
        samples.groupBy("location_id", clock.day_of("ts").alias("reading_date"))
        .agg(F.count("kwh_m2").alias("n_values"), stable_sum("kwh_m2").alias("sun"))
        .filter(col("n_values") >= FULL_DAY_MIN_SAMPLES)
        .drop("n_values")
    )


def monthly_irradiance(samples: DataFrame) -> DataFrame:
    """Sum kWh/m² per location and month, zero-filling between its first and last sample."""
    by_month = samples.groupBy("location_id", clock.month_of("ts").alias("month_start"))
    totals = by_month.agg(stable_sum("kwh_m2").alias("kwh_m2"))
    return fill_months(totals, ["location_id"]).fillna(0.0, ["kwh_m2"])


def annual_irradiance(samples: DataFrame) -> DataFrame:
    """Sum kWh/m² per location and year, zero-filling between its first and last sample."""
    by_year = samples.groupBy("location_id", year("ts").alias("year"))
    totals = by_year.agg(stable_sum("kwh_m2").alias("kwh_m2"))
    return fill_years(totals, ["location_id"]).fillna(0.0, ["kwh_m2"])


def record_spans(monthly: DataFrame) -> DataFrame:
    """Summarize :func:`monthly_irradiance` into a month range and a total per location."""
    return monthly.groupBy("location_id").agg(
        F.count("*").alias("n_months"),
        F.min("month_start").alias("first_month"),
        F.max("month_start").alias("last_month"),
        stable_sum("kwh_m2").alias("total_kwh_m2"),
    )


def location_summary(lines: DataFrame, sites: DataFrame) -> DataFrame:
    """Return each location's coordinates, site count, file status and :func:`record_spans`.

    Each coordinate is parsed from its first occurrence in the preamble, and is null if that value
    is malformed or out of range.
    """
    text = col("text")
    formats = materialize(detect_file_formats(lines))
    label = coalesce(*(when(text.startswith(name), name) for name in COORDINATE_LIMITS))
    degrees = parse_finite_number(strip(regexp_extract(text, "(?s):(.*)", 1)))
    raw_coordinates = (
        _strip_lines(lines)
        .select(
            "location_id",
            label.alias("name"),
            struct("line_no", degrees.alias("degrees")),
        )
        .toDF("location_id", "name", "line")
        .filter(col("name").isNotNull())
        .groupBy("location_id")
        .agg(
            *(
                F.min(when(col("name") == n, col("line"))).alias(n)
                for n in COORDINATE_LIMITS
            )
        )
    )

    def validate_coordinate(name: str) -> Column:
        line = col(name)
        in_preamble = col("header_line").isNull() | (line.line_no < col("header_line"))
        is_valid = in_preamble & (F.abs(line.degrees) <= COORDINATE_LIMITS[name])
        return when(is_valid, line.degrees).alias(name.lower())

    site_counts = (
        sites.filter(col("location_id").isNotNull()).groupBy("location_id").count()
    )
    spans = record_spans(monthly_irradiance(with_energy(parse_samples(lines, formats))))
    return (
        formats.join(raw_coordinates, "location_id", "left")
        .join(spans, "location_id", "left")
        .join(site_counts, "location_id", "full")
        .fillna({"count": 0, "status": "no_file", "n_months": 0})
        .select(
            "location_id",
            *map(validate_coordinate, COORDINATE_LIMITS),
            col("count").alias("n_sites"),
            "status",
            *spans.columns[1:],
        )
    )
