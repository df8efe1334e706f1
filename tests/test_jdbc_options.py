"""JDBC read and write options; no database is reachable from the tests, so only options are checked."""

from __future__ import annotations

import pytest

from starmart.sources import jdbc


def test_read_in_slices_needs_every_slicing_option():
    options = jdbc.read_options("public.mock_data", partition_column="id", lower_bound=1, upper_bound=10_000, num_partitions=8)
    assert options["partitionColumn"] == "id"
    assert options["numPartitions"] == "8"
    assert options["lowerBound"] == "1" and options["upperBound"] == "10000"
    with pytest.raises(ValueError):
        jdbc.read_options("public.mock_data", partition_column="id")


def test_unsliced_read_has_no_slicing_options():
    options = jdbc.read_options("public.mock_data")
    assert "partitionColumn" not in options and options["dbtable"] == "public.mock_data"


def test_mart_reload_keeps_definition_and_caps_connections():
    options = jdbc.write_options("mart_sales_by_time", keep_definition=True, max_connections=4)
    assert options["truncate"] == "true"
    assert options["numPartitions"] == "4"
    assert jdbc.write_options("fact_sales")["truncate"] == "false"
