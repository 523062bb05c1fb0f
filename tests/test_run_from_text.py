"""The study runs end to end from delimited-text inputs."""

from __future__ import annotations

import os

import numpy as np

from screenwise.plans.run import run_study
from screenwise.sources import text


def test_text_inputs_to_predictions_and_graphs(spark, tmp_path):
    rng = np.random.default_rng(8)
    folder = tmp_path / "expression"
    folder.mkdir()
    clinical_lines = ["\t".join(f"h{i}" for i in range(59))]
    map_lines = []
    for p in range(40):
        # Made-up patients, barcodes and expression files for the test.
        patient = f"TEST-{p:02d}-ABCD"
        label = p % 2
        fields = [""] * 59
        for pos, value in zip(
            text.CLINICAL_COLUMNS,
            [patient, "Male" if p % 3 else "Female", "T2", "N1" if label else "N0", "Smoker", str(10 + p), str(-20000 - 50 * p), "55"],
        ):
            fields[pos] = value
        clinical_lines.append("\t".join(fields))
        name = f"lab.{p:04d}.rnaseqv2.genes.normalized_results"
        map_lines.append(f"{name}\t{patient}-01A-11R")
        genes = ["gene_id\tnormalized_count"]
        for g in range(12):
            value = 1000 + 300 * rng.normal() + (400 * label if g < 3 else 0) - (400 * label if g == 3 else 0)
            genes.append(f"G{g}|{100 + g}\t{value:.4f}")
        (folder / name).write_text("\n".join(genes) + "\n")
    clinical = tmp_path / "clinical.txt"
    clinical.write_text("\n".join(clinical_lines) + "\n")
    sample_map = tmp_path / "map.txt"
    sample_map.write_text("\n".join(map_lines) + "\n")

    out = run_study(spark, str(clinical), str(sample_map), str(folder), str(tmp_path / "out"), k=6)
    mlr = spark.read.option("sep", "\t").csv(out.mlr_predictions, schema="label double, score double").collect()
    svm = spark.read.option("sep", "\t").csv(out.svm_predictions, schema="label double, score double").collect()
    assert len(mlr) == len(svm) == 40 // 5 - 1
    positive = os.path.join(out.networks, "network=positive")
    lines = [line for f in sorted(os.listdir(positive)) if f.startswith("part-") for line in open(os.path.join(positive, f))]
    assert lines[0].startswith("nodedef>") and any(line.startswith("edgedef>") for line in lines)
