"""Delimited text inputs and outputs round-trip exactly."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from screenwise.operators import network
from screenwise.sources import text


def test_clinical_export_is_read_by_position(spark, tmp_path):
    header = "\t".join(f"col{i}" for i in range(59))
    values = [""] * 59
    # A made-up clinical export line with the used fields at their positions.
    for pos, value in zip(text.CLINICAL_COLUMNS, ["PATIENT00001", "Male", "T2a", "N1", "Smoker", "12.5", "-20000", "55"]):
        values[pos] = value
    path = tmp_path / "clinical.txt"
    path.write_text(header + "\n" + "\t".join(values) + "\n")
    row = text.scan_clinical(spark, str(path)).collect()
    assert len(row) == 1
    assert [row[0][c] for c in text.CLINICAL_NAMES] == ["PATIENT00001", "Male", "T2a", "N1", "Smoker", "12.5", "-20000", "55"]


def test_sample_map_keeps_its_first_line(spark, tmp_path):
    path = tmp_path / "map.txt"
    path.write_text("file_name\tbarcode\na.genes.normalized_results\tPATIENT00001-01A\n")
    assert text.scan_sample_map(spark, str(path)).count() == 2


def test_expression_directory_scan_tags_rows_with_their_file(spark, tmp_path):
    folder = tmp_path / "expr"
    folder.mkdir()
    (folder / "x.genes.normalized_results").write_text("gene_id\tnormalized_count\nA|1\t5.5\nB|2\t1\n")
    (folder / "y.isoforms.txt").write_text("isoform_id\tnormalized_count\nuc1\t2\n")
    rows = text.scan_expression_dir(spark, str(folder)).collect()
    assert sorted((r["sample_file"], r["gene_key"], r["normalized_count"]) for r in rows) == [
        ("x.genes.normalized_results", "A|1", 5.5),
        ("x.genes.normalized_results", "B|2", 1.0),
    ]


def test_fold_predictions_round_trip_every_line(spark, tmp_path):
    preds = spark.createDataFrame(
        [(1, 1, 1.0, 0.25), (1, 1, 0.0, -0.5), (1, 2, 1.0, 0.75), (2, 1, 0.0, 0.0)],
        "run int, fold int, label double, score double",
    )
    out = str(tmp_path / "preds")
    text.write_fold_predictions(preds, out, ["run", "fold"])
    with pytest.raises(AnalysisException):  # files of an earlier run are never removed
        text.write_fold_predictions(preds.limit(1), out, ["run", "fold"])
    back = text.scan_fold_predictions(spark, out, ["run", "fold"])
    got = sorted((int(r["run"]), int(r["fold"]), r["label"], r["score"]) for r in back.collect())
    assert got == sorted(tuple(r) for r in preds.collect())


def test_gdf_files_have_both_sections_in_order(spark, tmp_path):
    rows = [
        ("positive", "node", 10, None, 168.0, 1),
        ("positive", "node", 2, None, 146.5, 1),
        ("positive", "edge", 2, 10, 0.9, None),
        ("negative", "node", 30, None, 146.5, -1),
    ]
    nets = spark.createDataFrame(rows, "network string, element string, node1 int, node2 int, weight double, signum int")
    out = str(tmp_path / "gdf")
    network.write_gdf(nets, out)
    positive_dir = os.path.join(out, "network=positive")
    files = [f for f in os.listdir(positive_dir) if f.startswith("part-")]
    lines = [line for f in sorted(files) for line in open(os.path.join(positive_dir, f)).read().splitlines()]
    assert lines == [network.GDF_NODE_HEADER, "2,146.5,1", "10,168.0,1", network.GDF_EDGE_HEADER, "2,10,0.9"]
    negative = spark.read.text(os.path.join(out, "network=negative")).collect()
    assert [r["value"] for r in negative] == [network.GDF_NODE_HEADER, "30,146.5,-1", network.GDF_EDGE_HEADER]
    assert nets.filter(F.col("element") == "edge").count() == 1
