"""Reformulated searches, and the evaluation set of ratings and judgments."""

import os
import tempfile

import pytest

from releval.jobs import evaluation
from releval.plans.evaluation import write_evaluation_set
from releval.sources import schemas
from tests.conftest import data_dir


def test_votes_that_cancel_out_are_set_aside(spark):
    # made-up ratings without any entity
    ratings = [("A ", "en", "x", 1), ("a", "en", "x", -1), ("a", "en", "y", 1), ("a", "en", "y", 0), ("a", "en", "z", None), (None, "en", "x", 1)]
    path = os.path.join(tempfile.mkdtemp(prefix="evaluation-"), "set")
    rated = write_evaluation_set(spark.createDataFrame(ratings, "term string, language string, result string, rating int"), spark.createDataFrame([], schemas.ENTITIES), path)
    assert [tuple(r)[1:] for r in rated.collect()] == [("a", None, "en", "y", 1)]
    assert [tuple(r) for r in spark.read.parquet(path + "/undecided").collect()] == [("a", "en", "x", 2)]
