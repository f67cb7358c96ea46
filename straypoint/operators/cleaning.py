"""From raw text lines to typed points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import is_incomplete, with_parsed_fields
from ..sources.points import finite_points


def drop_incomplete_lines(lines: DataFrame) -> DataFrame:
    """Drop lines that are empty or start or end with a comma (raw text, untrimmed)."""
    return lines.filter(~is_incomplete("value"))


def with_parsed(lines: DataFrame) -> DataFrame:
    """Complete lines with ``x``, ``y`` and ``reason`` (null when well formed)."""
    return with_parsed_fields(drop_incomplete_lines(lines))


def parse_points(lines: DataFrame) -> DataFrame:
    """Complete lines with ``x``, ``y`` and ``malformed``, never failing.

    ``x`` and ``y`` are null on malformed lines.  Other input columns pass
    through unchanged.
    """
    return (with_parsed(lines).withColumn("malformed", F.col("reason").isNotNull())
            .drop("reason"))


def clean_points(lines: DataFrame) -> DataFrame:
    """Complete, well-formed lines with their parsed ``x`` and ``y``.

    This is the drop mode: malformed lines disappear.  Duplicate lines and
    duplicate coordinates stay.
    """
    return with_parsed(lines).filter(F.col("reason").isNull()).drop("reason")


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Malformed lines with ``reason``; incomplete lines are not malformed."""
    return with_parsed(lines).filter(F.col("reason").isNotNull()).drop("x", "y")


def line_status(lines: DataFrame) -> DataFrame:
    """Every line with ``status``: ``incomplete``, ``malformed`` or ``clean``,
    and its parsed ``x``, ``y`` and ``reason``."""
    parsed = with_parsed_fields(lines)
    return parsed.withColumn(
        "status",
        F.when(is_incomplete("value"), F.lit("incomplete"))
        .when(F.col("reason").isNotNull(), F.lit("malformed"))
        .otherwise(F.lit("clean")))


def as_points(df: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """Type ``x`` and ``y`` as doubles and keep rows where both are finite."""
    typed = df.withColumn(x, F.col(x).cast("double")).withColumn(y, F.col(y).cast("double"))
    return finite_points(typed, x, y)
