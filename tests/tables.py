"""Writing small hand-made tables in the layout the jobs read."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import types as T

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 1, 1, tzinfo=UTC)

SCHEMAS = {
    "points": "point_id bigint, dataset string, x double, y double, observed_at timestamp, "
              "loaded_at timestamp, device string",
    "center_sets": "set_id bigint, dataset string, cluster_id int, x double, y double, "
                   "fitted_at timestamp",
    "datasets": "dataset string, k int, a double, seed bigint, detect_outliers boolean, "
                "remove_outliers boolean, on_malformed string, owner string, registered_at timestamp",
    "point_lines": "line_id bigint, delivery_id bigint, dataset string, file_path string, "
                   "line_no bigint, value string, landed_at timestamp",
    "point_files": "delivery_id bigint, file_path string, dataset string, produced_at timestamp, "
                   "landed_at timestamp, declared_lines bigint",
    "point_reviews": "review_id bigint, point_id bigint, verdict string, reviewer string, "
                     "reviewed_at timestamp",
}


def write_tables(spark, folder: str, **tables) -> str:
    """Write each keyword's rows as ``<name>.parquet`` under ``folder``;
    tables not given are written empty."""
    for name, ddl in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, ddl).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder


def point_rows(dataset: str, coords, first_id: int = 1, loaded=T0):
    return [(first_id + i, dataset, float(x), float(y), loaded, loaded, "dev-01")
            for i, (x, y) in enumerate(coords)]


def registry_row(dataset: str, k=None, a=None, seed=None, detect=True, remove=False,
                 on_malformed="drop"):
    return (dataset, k, a, seed, detect, remove, on_malformed, "team-test", T0)


def center_rows(dataset: str, set_id: int, coords, fitted=T0):
    return [(set_id, dataset, i, float(x), float(y), fitted) for i, (x, y) in enumerate(coords)]
