"""Expressions that classify and parse raw ``x,y`` text lines.

A line is *incomplete* when it is empty or starts or ends with a comma; such
lines are dropped silently.  Any other line is split on commas; the first two
fields, trimmed of the control and space characters U+0000..U+0020, must each
be a plain decimal number that parses to a finite double.  Extra fields are
ignored.  A line failing this is *malformed*, and ``malformed_reason`` names
the first rule it breaks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.  Words such as NaN or Infinity do not match.
NUMBER_PATTERN = r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"

# Whole-field match; \A and \z anchor at the true ends of the text.
_NUMBER_FIELD = r"\A" + NUMBER_PATTERN + r"\z"
_BLANKS = "".join(map(chr, range(0x21)))

# Reason codes for malformed lines, in the order they are tested.
ONE_FIELD = "one_field"
BLANK_FIELD = "blank_field"
NOT_A_NUMBER = "not_a_number"
NOT_FINITE = "not_finite"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_incomplete(value) -> Column:
    """True for the empty line and lines starting or ending with a comma.

    The test is on the raw text: no trimming, so ``' ,1'`` is complete.
    """
    v = _col(value)
    return (v == F.lit("")) | v.startswith(",") | v.endswith(",")


def trim_blanks(text: Column) -> Column:
    """Remove characters U+0000..U+0020 from both ends."""
    return F.btrim(text, F.lit(_BLANKS))


def first_field(value) -> Column:
    """Text before the first comma (the whole line if it has none)."""
    return F.substring_index(_col(value), ",", 1)


def second_field(value) -> Column:
    """Text between the first and second comma; null if there is no comma."""
    v = _col(value)
    return F.when(F.instr(v, ",") > 0,
                  F.substring_index(F.substring_index(v, ",", 2), ",", -1))


def is_number_text(text: Column) -> Column:
    """True when the (trimmed) text is a plain decimal number."""
    return F.coalesce(text.rlike(_NUMBER_FIELD), F.lit(False))


def to_double(text: Column) -> Column:
    """The number's double value, null unless the text is a plain number."""
    return F.when(is_number_text(text), text.try_cast("double"))


def is_finite(v: Column) -> Column:
    """True for a non-null double that is neither NaN nor infinite."""
    return (v.isNotNull() & ~F.isnan(v)
            & (v != F.lit(float("inf"))) & (v != F.lit(float("-inf"))))


def parsed_line(value) -> Column:
    """Struct ``(x, y, reason)`` for one complete line, as one expression.

    ``x`` and ``y`` are set only when both fields are valid; ``reason`` is null
    for a valid line and otherwise the first failing rule:
    ``one_field``, ``blank_field``, ``not_a_number``, ``not_finite``.
    Prefer ``with_parsed_fields`` on DataFrames: it evaluates each regular
    expression once per row.
    """
    v = _col(value)
    f1 = trim_blanks(first_field(v))
    f2 = trim_blanks(second_field(v))
    return _classify(f1, f2, is_number_text(f1), is_number_text(f2),
                     to_double(f1), to_double(f2))


def _classify(f1, f2, num1, num2, v1, v2) -> Column:
    reason = (
        F.when(f2.isNull(), F.lit(ONE_FIELD))
        .when((f1 == F.lit("")) | (f2 == F.lit("")), F.lit(BLANK_FIELD))
        .when(~num1 | ~num2, F.lit(NOT_A_NUMBER))
        .when(~is_finite(v1) | ~is_finite(v2), F.lit(NOT_FINITE))
    )
    ok = reason.isNull()
    return F.struct(F.when(ok, v1).alias("x"), F.when(ok, v2).alias("y"), reason.alias("reason"))


def with_parsed_fields(df, value: str = "value", prefix: str = "_"):
    """Add ``x``, ``y`` and ``reason`` (see ``parsed_line``) to ``df``.

    The parse runs in stages separated by ``inline`` generators.  The
    optimizer does not inline expressions through a generator, so the field
    split and each regular expression are evaluated exactly once per row,
    however many later expressions use their results.
    """
    v = F.col(value)
    f1, f2 = f"{prefix}f1", f"{prefix}f2"
    n1, n2, d1, d2 = f"{prefix}n1", f"{prefix}n2", f"{prefix}d1", f"{prefix}d2"
    staged = df.select("*", F.inline(F.array(F.struct(
        trim_blanks(first_field(v)).alias(f1), trim_blanks(second_field(v)).alias(f2)))))
    staged = staged.select("*", F.inline(F.array(F.struct(
        is_number_text(F.col(f1)).alias(n1), is_number_text(F.col(f2)).alias(n2)))))
    staged = staged.select("*", F.inline(F.array(F.struct(
        F.when(F.col(n1), F.col(f1).try_cast("double")).alias(d1),
        F.when(F.col(n2), F.col(f2).try_cast("double")).alias(d2)))))
    parsed = _classify(F.col(f1), F.col(f2), F.col(n1), F.col(n2), F.col(d1), F.col(d2))
    return (staged.withColumn(f"{prefix}p", parsed)
            .withColumns({"x": F.col(f"{prefix}p.x"), "y": F.col(f"{prefix}p.y"),
                          "reason": F.col(f"{prefix}p.reason")})
            .drop(f1, f2, n1, n2, d1, d2, f"{prefix}p"))
