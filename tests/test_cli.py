"""Tests for the command-line interface."""

import os
import subprocess
import sys

import pyarrow.parquet as pq
import pytest
from traitforge import cli
from traitforge.catalog import get_all_jobs


def test_lists_all_jobs_with_descriptions(capsys):
    cli.main([])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_all_jobs())
    assert all(line.endswith(".") for line in lines)


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        ("no_such_job", "there is no job"),
        ("geo_extent", "needs --input"),
        (
            "geo_extent --input a --output b --set depth=3",
            "unexpected keyword argument 'depth'",
        ),
        ("geo_extent --input a --output b --set depth", "is not NAME=VALUE"),
    ],
)
def test_invalid_arguments_are_reported_before_spark_starts(capsys, arguments, message):
    with pytest.raises(SystemExit):
        cli.main(arguments.split())
    assert message in capsys.readouterr().err
