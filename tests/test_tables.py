"""Layer sinks: overwrite with a schema guard, drop-and-recreate, and the bronze job."""

import datetime as dt
import os

import pytest

from stationlab.plans import layers
from stationlab.sources.catalog import SchemaMismatchError, Workspace, overwrite_table, replace_table
from stationlab.sources.tables import MissingColumnsError


def test_namespace_twice_and_second_write_replaces(spark):
    ws = Workspace.fresh(spark)
    ws.ensure()
    overwrite_table(ws, "t", spark.createDataFrame([(1,), (2,)], "a long"))
    overwrite_table(ws, "t", spark.createDataFrame([(3,)], "a long"))
    assert [r.a for r in ws.read("t").collect()] == [3]


def test_schema_change_is_refused_and_old_rows_stay(spark):
    ws = Workspace.fresh(spark)
    overwrite_table(ws, "t", spark.createDataFrame([(1,)], "a long"))
    with pytest.raises(SchemaMismatchError, match="new columns"):
        overwrite_table(ws, "t", spark.createDataFrame([(1, "x")], "a long, b string"))
    with pytest.raises(SchemaMismatchError, match="changed types"):
        overwrite_table(ws, "t", spark.createDataFrame([(1.0,)], "a double"))
    assert [r.a for r in ws.read("t").collect()] == [1]


def test_replace_accepts_a_new_schema(spark):
    ws = Workspace.fresh(spark)
    replace_table(ws, "g", spark.createDataFrame([(1,)], "a long"))
    rows = replace_table(ws, "g", spark.createDataFrame([(1, "x"), (2, "y")], "a long, b string"))
    assert rows == 2 and ws.read("g").columns == ["a", "b"]


def test_missing_source_column_fails(spark):
    ws = Workspace.fresh(spark)
    with pytest.raises(MissingColumnsError):
        layers.bronze_stage(ws, spark.createDataFrame([("S",)], "station string"), layers.run_timestamp())


def test_missing_layer_counts_null(spark):
    ws = Workspace.fresh(spark)
    counts = {r.layer: r.rows for r in layers.layer_row_counts(ws).collect()}
    assert counts == {"bronze": None, "silver": None, "gold": None, "predictions": None}


def test_recommended_settings_keep_existing_values(spark):
    from stationlab.session import RECOMMENDED, apply_recommended

    before = spark.conf.get("spark.sql.session.timeZone")
    apply_recommended(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == before
    assert "spark.sql.sources.partitionOverwriteMode" not in RECOMMENDED
