"""The outlier criterion.

Per cluster, mu is the mean and sigma the population standard deviation of
the distance to the cluster center.  A point is an outlier when its distance
is strictly greater than ``mu + a * sigma``.  A cluster whose sigma is not
above ``SIGMA_FLOOR * mu`` has no measurable spread and flags nothing, so
rounding noise on equal distances never creates outliers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..defaults import SIGMA_FLOOR


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def threshold(mu, sigma, a) -> Column:
    """Distance cut-off ``mu + a * sigma``."""
    return _col(mu) + _col(a) * _col(sigma)


def is_outlier(distance, mu, sigma, a) -> Column:
    """True iff ``sigma > SIGMA_FLOOR * mu`` and ``distance > mu + a * sigma``."""
    mu, sigma = _col(mu), _col(sigma)
    return (sigma > F.lit(SIGMA_FLOOR) * mu) & (_col(distance) > threshold(mu, sigma, a))


def can_flag(n_points, a) -> Column:
    """False for clusters too small to ever hold an outlier at multiplier ``a``.

    No value lies more than ``sqrt(n - 1)`` population deviations above the
    mean of ``n`` values, so a cluster with ``n - 1 <= a * a`` is blind.
    """
    a = _col(a)
    return (_col(n_points) - F.lit(1)) > a * a
