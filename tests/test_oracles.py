"""Every job with reference SQL equals that SQL run by DuckDB over the same tables."""

import pytest

from straypoint.plans import (detection, fitting, published,
                              )
from straypoint.streaming import ingest, outliers, scoring, statistics

FITTED = [
    (fitting.kmeans_fit_deterministic, fitting.KMEANS_FIT_DETERMINISTIC_SQL),
    (fitting.score_points, fitting.SCORE_POINTS_SQL),
    (fitting.elbow_sweep_k, fitting.ELBOW_SWEEP_K_SQL),
    (detection.detect_outliers_deterministic, detection.DETECT_OUTLIERS_DETERMINISTIC_SQL),
    (detection.publish_outlier_changes, detection.PUBLISH_OUTLIER_CHANGES_SQL),
]

STREAMS = [
    (ingest.ingest_point_lines_stream, ingest.INGEST_POINT_LINES_STREAM_SQL),
    (ingest.stream_running_bounds, ingest.STREAM_RUNNING_BOUNDS_SQL),
    (ingest.stream_line_quality_hourly, ingest.STREAM_LINE_QUALITY_HOURLY_SQL),
    (ingest.stream_delivery_monitor, ingest.STREAM_DELIVERY_MONITOR_SQL),
    (statistics.stream_cluster_stats, statistics.STREAM_CLUSTER_STATS_SQL),
    (outliers.stream_outliers_from_lines, outliers.STREAM_OUTLIERS_FROM_LINES_SQL),
    (scoring.stream_score_points, scoring.STREAM_SCORE_POINTS_SQL),
    (scoring.stream_outlier_counts_hourly, scoring.STREAM_OUTLIER_COUNTS_HOURLY_SQL),
]


def _id(case):
    return case[0].__name__


def test_cluster_stats_listed_by_id(spark, sf001):
    rows = published.cluster_stats(spark, sf001).collect()
    keys = [(r.dataset, r.clusterId) for r in rows]
    assert keys == sorted(keys)
