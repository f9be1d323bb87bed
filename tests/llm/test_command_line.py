"""Tests for the corpus operators' CLI."""

import inspect

import pytest
from pyspark.errors import AnalysisException

from tests.support import collect_tuples
from trunkline.llm import queries
from trunkline.llm.__main__ import main


def test_help_lists_every_report(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    functions = inspect.getmembers(queries, inspect.isfunction)
    reports = {
        name for name, function in functions if function.__module__ == queries.__name__
    }
    assert reports <= set(capsys.readouterr().out.split())


def test_writes_report_and_fails_if_output_exists(spark, tiny_dir, tmp_path):
    output_path = str(tmp_path / "layout")
    main(["shard_layout", tiny_dir, "--output", output_path])
    assert collect_tuples(spark.read.parquet(output_path)) == collect_tuples(
        queries.shard_layout(spark, tiny_dir)
    )
    with pytest.raises(AnalysisException, match="already exists"):
        main(["shard_layout", tiny_dir, "--output", output_path])
