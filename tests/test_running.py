"""Tests for job execution: the CLI, the shared scratch directory and query plans."""

import re
import subprocess
import sys
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark import cloudpickle

from dinescope.catalog import JOBS
from dinescope.cli import main
from dinescope.errors import SetupError
from dinescope.operators.geometry import row_slices
from dinescope.plans.folders import cleaned_scrape
from dinescope.sources.scratch import shared_folder, staged
from dinescope.sources.tables import read_table


def capture_final_plan(spark, job: str, source: str, capsys) -> str:
    result_df = JOBS[job](spark, source)
    result_df.collect()
    result_df.explain()
    return capsys.readouterr().out


def test_cli_runs_job_with_options(spark, sample, output, capsys):
    options = ["--zones", "North", "East", "--no-online", "--save", output]
    assert main(["cost_box_stats", sample, *options]) == 0
    assert "whisker_low" in capsys.readouterr().out
    saved_df = read_table(spark, output, "cost_box_stats")
    assert sorted(row.zone for row in saved_df.collect()) == ["East", "North"]


def test_cli_reports_missing_input_table(spark, output, capsys):
    assert main(["top_neighbourhoods", output]) == 1
    assert "table fact_restaurant_performance not found" in capsys.readouterr().err


@pytest.mark.parametrize("arguments", [[], *([job] for job in JOBS)], ids=str)
def test_every_job_has_help(arguments, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([*arguments, "--help"])
    assert "usage" in capsys.readouterr().out


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
@pytest.mark.parametrize("needs_one_machine", [shared_folder])
def test_cluster_does_not_fall_back_to_local_storage(master, needs_one_machine):
    mock_spark = mock.Mock(
        **{"conf.get.return_value": None, "sparkContext.master": master}
    )
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(SetupError):
        needs_one_machine(mock_spark)


def test_staging_uses_shared_folder_and_removes_only_its_own_files(spark):
    shared_dir = Path(urlparse(shared_folder(spark)).path)
    with staged(spark.range(3)) as staged_df:
        staging_dir = Path(urlparse(staged_df.inputFiles()[0]).path).parent
        assert staging_dir.parent == shared_dir
    assert shared_dir.exists()
    assert not staging_dir.exists()


@pytest.mark.parametrize(
    "job", ["load_star_schema", "listing_history", "cluster_neighbourhoods"]
)
def test_job_cleans_up_scratch_data_after_writing_output(spark, awkward, output, job):
    shared_dir = Path(urlparse(shared_folder(spark)).path)
    existing_files = set(shared_dir.rglob("part-*"))
    assert JOBS[job](spark, awkward, output).collect()
    assert set(shared_dir.rglob("part-*")) <= existing_files


def test_executor_code_runs_without_package_installed(tmp_path):
    script = (
        "import pickle, sys; print(len(pickle.load(sys.stdin.buffer)(8_000, 1_000)))"
    )
    command = [sys.executable, "-I", "-c", script]
    pickled_fn = cloudpickle.dumps(row_slices)
    assert (
        subprocess.check_output(command, input=pickled_fn, cwd=tmp_path).strip() == b"2"
    )


def test_report_uses_column_pruning_and_predicate_pushdown(
    spark, settings, sample, capsys
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = capture_final_plan(spark, "top_neighbourhoods", sample, capsys)
    assert (
        "ReadSchema: struct<location_id:bigint,rating:decimal(3,1),votes:int>" in plan
    )
    assert "PushedFilters: [IsNotNull(rating)" in plan


def test_cleaning_uses_single_shuffle_without_reviews_column(spark, sample, capsys):
    cleaned_scrape(spark, sample).explain()
    [shuffle] = re.findall(r"Exchange hashpartitioning.*", capsys.readouterr().out)
    assert "reviews_list" not in shuffle


def test_window_group_limit_is_applied_before_shuffle(spark, sample, capsys):
    plan = capture_final_plan(spark, "top_listings_per_neighbourhood", sample, capsys)
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "job",
    ["zone_market_gap", "neighbourhood_cuisine_gaps", "suggest_zones", "cuisine_pairs"],
)
def test_comparison_jobs_avoid_cross_joins_and_python_udfs(spark, sample, capsys, job):
    assert not re.search(
        "Cartesian|NestedLoop|Python", capture_final_plan(spark, job, sample, capsys)
    )
