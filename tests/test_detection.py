"""The whole detection job: written outputs, flags, strict mode and restarts."""

import glob
import gzip
import os

import pytest
from pyspark.sql import functions as F

from straypoint.plans import detection, lines
from straypoint.sources import runs


@pytest.fixture(scope="module")
def run_dir():
    import tempfile
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="module")
def result(spark, sf0001, run_dir):
    return detection.detect_outliers_from_lines(spark, sf0001, out_dir=run_dir).toPandas()


def test_settings_shape_the_rows(spark, sf0001, result):
    reg = spark.read.parquet(os.path.join(sf0001, "datasets.parquet")).toPandas().set_index("dataset")
    assert set(result.dataset) <= set(reg.index)
    for ds, g in result.groupby("dataset"):
        if not reg.loc[ds].detect_outliers:
            assert g.euclideanDistanceFromCenter.isna().all() and g.is_outlier.isna().all()
        else:
            assert g.euclideanDistanceFromCenter.notna().all()
            if reg.loc[ds].remove_outliers:
                assert not g.is_outlier.any()
    assert result.line_id.is_unique


def test_strict_datasets_with_malformed_lines_emit_nothing(spark, sf0001, result):
    failing = {r.dataset for r in lines.strict_mode_failures(spark, sf0001).collect()}
    assert failing, "the test tables hold strict datasets with malformed lines"
    assert not failing & set(result.dataset)


def test_centers_file_is_single_sorted_and_fixed_point(run_dir, result):
    folders = glob.glob(os.path.join(run_dir, "runs", "*", "centers", "dataset=*"))
    assert folders
    for folder in folders:
        parts = glob.glob(os.path.join(folder, "part-*.csv"))
        assert len(parts) == 1
        text = open(parts[0]).read().splitlines()
        assert text[0] == "x,y,clusterId"
        ids = [int(line.split(",")[2]) for line in text[1:]]
        assert ids == sorted(ids)
        for line in text[1:]:
            x, y, _ = line.split(",")
            assert len(x.split(".")[1]) == 6 and len(y.split(".")[1]) == 6


def test_predictions_read_back_unchanged(spark, run_dir, result):
    back = detection.read_predictions(spark, run_dir).toPandas()
    mine = result.rename(columns={"line_id": "id"})
    merged = mine.merge(back, on=["dataset", "id"], suffixes=("", "_csv"))
    assert len(merged) == len(mine) == len(back)
    for c in detection.SCORE_COLUMNS:
        a, b = merged[c], merged[c + "_csv"]
        assert ((a == b) | (a.isna() & b.isna())).all(), c


def test_outputs_hold_points_once_and_gzipped_text(spark, run_dir, result):
    """Scores follow from a point's cluster, so only the predictions spell them out."""
    stored = spark.read.parquet(*glob.glob(os.path.join(run_dir, "runs", "*", "results")))
    assert set(stored.columns) == {"dataset", "id", "x", "y", "clusterId"}
    parts = glob.glob(os.path.join(run_dir, "runs", "*", "predictions", "folder=*", "part-*"))
    n_lines = 0
    for part in parts:
        with gzip.open(part, "rt") as fh:
            header, *text = fh.read().splitlines()
        assert header == ",".join(["dataset", "id", *detection.SCORE_COLUMNS])
        n_lines += len(text)
    assert parts and n_lines == len(result)


def _grids_with_one_outlier(folder, extra=()):
    """Two grids far apart and the point (13, 0), as a text file of points."""
    os.makedirs(folder, exist_ok=True)
    grid = [f"{x + far},{y + far}" for far in (0, 100) for x in range(-2, 3) for y in range(-2, 3)]
    with open(os.path.join(folder, "points.csv"), "w") as fh:
        fh.write("\n".join([*grid, "13,0", *extra]) + "\n")
    return folder


def _report(spark, out):
    return [r.value for r in detection.read_report(spark, out).collect()]


@pytest.mark.parametrize("remove, n_rows", [(True, 50), (False, 51)])
def test_report_holds_removed_outliers(spark, scratch, remove, n_rows):
    text, out = _grids_with_one_outlier(os.path.join(scratch, "in")), os.path.join(scratch, "out")
    rows = detection.outlier_pipeline(spark, text, out, k=2, remove_outliers=remove)
    assert rows.count() == n_rows
    assert _report(spark, out) == ["(13.00000, 0.00000)"]


def test_rerun_follows_changed_input_and_settings(spark, scratch):
    text, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    # a header line and two points, made up for the test
    _grids_with_one_outlier(text, ["x,y"])
    with pytest.raises(ValueError, match="not_a_number"):
        detection.outlier_pipeline(spark, text, out, k=2)
    _grids_with_one_outlier(text, ["1,1", "101,101"])
    assert detection.outlier_pipeline(spark, text, out, k=2).count() == 52
    assert detection.read_quarantine(spark, out).count() == 0
    assert _report(spark, out) == ["(13.00000, 0.00000)"]
    assert detection.outlier_pipeline(spark, text, out, k=2, a=1000.0).count() == 53
    assert _report(spark, out) == []


def test_failed_or_emptied_input_hides_earlier_output(spark, scratch):
    text, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")

    def shown():
        return [f(spark, out).count() for f in (detection.read_report, detection.read_centers,
                                                detection.read_predictions, detection.read_results)]

    _grids_with_one_outlier(text)
    detection.outlier_pipeline(spark, text, out, k=2)
    assert shown() == [1, 2, 50, 50]
    _grids_with_one_outlier(text, ["x,y"])  # a header line, made up for the test
    with pytest.raises(ValueError, match="not_a_number"):
        detection.outlier_pipeline(spark, text, out, k=2)
    assert shown() == [0, 0, 0, 0]
    assert [r.failed for r in runs.published(spark, out)] == [True]
    _grids_with_one_outlier(text)
    detection.outlier_pipeline(spark, text, out, k=2)
    assert shown() == [1, 2, 50, 50]
    with open(os.path.join(text, "points.csv"), "w") as fh:
        fh.write("\n")
    assert detection.outlier_pipeline(spark, text, out, k=2).count() == 0
    assert shown() == [0, 0, 0, 0]


def test_stopped_run_shows_nothing_of_itself(spark, scratch):
    settings = spark.createDataFrame([(d, 2, 3.5, 22, True, False, "drop") for d in "ab"], "dataset string, k int, a double, "
                                     "seed long, detect_outliers boolean, remove_outliers boolean, on_malformed string")

    def points(shift):
        return spark.createDataFrame([(i, d, float(i % 5 + shift), float(i % 3)) for i, d in enumerate("ab" * 20)],
                                     "id long, dataset string, x double, y double")

    def seen():
        return {(r.dataset, r.xOriginal) for r in detection.read_results(spark, scratch).collect()}

    detection.run_detection(points(0), settings, scratch)
    first = seen()
    with pytest.raises(detection.RunStopped):
        detection.run_detection(points(100), settings, scratch, batches=2, stop_after=1)
    assert seen() == first
    detection.run_detection(points(100), settings, scratch, batches=2)
    assert {x >= 100 for _, x in seen()} == {True} and len(seen()) == len(first)


def test_restart_equals_one_uninterrupted_run(spark, sf0001, result):
    again = detection.restart_detection_after_stop(spark, sf0001).toPandas()
    key = ["dataset", "line_id"]
    a = result.sort_values(key).reset_index(drop=True)
    b = again.sort_values(key).reset_index(drop=True)
    assert a.equals(b)


def test_unchanged_datasets_are_not_run_again(spark, sf0001, run_dir, result):
    written = {p: os.path.getmtime(p) for p in glob.glob(os.path.join(run_dir, "runs", "*", "results", "*", "part-*"))}
    again = detection.detect_outliers_from_lines(spark, sf0001, out_dir=run_dir)
    assert again.count() == len(result)
    assert written == {p: os.path.getmtime(p) for p in glob.glob(os.path.join(run_dir, "runs", "*", "results", "*", "part-*"))}


def test_text_pipeline_reads_raw_lines(spark, scratch):
    text = os.path.join(scratch, "input")
    os.makedirs(text)
    grid = [f"{x},{y}" for x in range(-2, 3) for y in range(-2, 3)]
    far = [f"{x + 100},{y + 100}" for x in range(-2, 3) for y in range(-2, 3)]
    # dirty lines as landed files hold them, made up for the test
    dirty = ["", ",2", "1,", "x,y", "13,0\r", " 7 , 8 ,note"]
    with open(os.path.join(text, "points.csv"), "w", newline="") as fh:
        fh.write("\n".join(grid + dirty + far) + "\n")
    out = os.path.join(scratch, "out")
    rows = detection.outlier_pipeline(spark, text, out, k=2, a=3.5, on_malformed="drop",
                                      remove_outliers=False).collect()
    # 50 grid points, "13,0\r" and " 7 , 8 ,note" are clean; the header is quarantined
    assert len(rows) == 52
    assert {(r.xOriginal, r.yOriginal) for r in rows} >= {(13.0, 0.0), (7.0, 8.0)}
    assert len({r.clusterId for r in rows}) == 2
    bad = detection.read_quarantine(spark, out).collect()
    assert [(r.value, r.reason) for r in bad] == [("x,y", "not_a_number")]
    with pytest.raises(ValueError, match="not_a_number"):
        detection.outlier_pipeline(spark, text, os.path.join(scratch, "strict"), k=2)
