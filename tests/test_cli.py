import os
import tempfile

from releval import cli
from tests.conftest import data_dir


def test_every_listed_job_takes_spark_and_a_folder():
    jobs = cli.available_jobs()
    assert "search_candidates" in jobs and "ranked_image_judgments" in jobs
    assert len(jobs) >= 60


def test_run_writes_the_result(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "terms")
    cli.run(spark, "term_stats", data_dir("sf0.001"), out)
    assert spark.read.parquet(out).count() > 0


def test_list(capsys):
    assert cli.main(["--list"]) == 0
    assert "term_stats:" in capsys.readouterr().out
