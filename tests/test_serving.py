"""Training from a file, serving from a model folder and replacing the model there."""

import os
import subprocess
import sys

import pytest

from datafolders import data_dir
from vitalstream.plans import serving
from vitalstream.plans.common import  records, spec_of
from vitalstream.sources.csv import write_csv

LOAD = """
import sys
from vitalstream.operators.models import ModelFolder
from vitalstream.session import build_session
spark = build_session("other", master="local[1]")
row = spark.createDataFrame([tuple(map(float, sys.argv[2:]))])
print("score", ModelFolder(spark, sys.argv[1]).score(row, row.columns).first()["probability"])
"""


@pytest.fixture(scope="module")
def trained(spark):
    from vitalstream.session import work_dir
    d, base = data_dir("sf0.001"), work_dir(spark, "serving-test")
    spec = spec_of(spark, d)
    write_csv(records(spark, d).select(*[f.name for f in spec.ordered]), f"{base}/records.csv")
    report = serving.train_from_csv(spark, f"{base}/records.csv", f"{base}/models", spec, num_trees=5, max_depth=4).first()
    return base, spec, report


def test_training_reports_the_file(spark, trained):
    _, spec, report = trained
    assert report.rows == records(spark, data_dir("sf0.001")).count()
    assert report.columns.split(", ")[0] == "age double" and len(report.columns.split(", ")) == len(spec.ordered)
    assert 0.6 < report.training_auc <= 1
