"""Fixed-point text for the centers file and the outlier report.

``format_string`` formats with the US locale inside the JVM, so the decimal
point is always '.' and there is no digit grouping, whatever the machine's
locale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed(v, decimals: int) -> Column:
    """``v`` as fixed-point text with exactly ``decimals`` decimals."""
    v = F.col(v) if isinstance(v, str) else v
    return F.format_string(f"%.{decimals}f", v)


def point_text(x, y, decimals: int = 5) -> Column:
    """``(x, y)`` with ``decimals`` decimals, as the outlier report prints it."""
    return F.concat(F.lit("("), fixed(x, decimals), F.lit(", "), fixed(y, decimals), F.lit(")"))
