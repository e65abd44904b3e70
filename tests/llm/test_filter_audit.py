"""The filter audit against its SQL statement and against documents made up for the tests."""

import os

import duckdb
import pytest

from stationlab.llm.filter_audit import audit_filters, document_failures, document_filter_audit
from stationlab.llm.filter_audit_sql import FILTER_AUDIT


def by_sql(folder):
    con = duckdb.connect()
    for name in ("documents", "labels"):
        path = f"{folder}/{name}.parquet"
        files = f"{path}/*.parquet" if os.path.isdir(path) else path
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
    return sorted(con.execute(FILTER_AUDIT).fetchall())


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
def test_audit_equals_sql(spark, data_dir, folder):
    source = os.path.join(data_dir, folder)
    assert sorted(map(tuple, document_filter_audit(spark, source).collect())) == by_sql(source)


def test_odd_rows(spark, tmp_path):
    """Nulls, ties, repeated ids, white space of all kinds, long texts and foreign columns."""
    good = " ".join(f"word{i}" for i in range(120))
    rows = [
        (1, good, "en", 0, "x"),
        (1, good, "de", 0, "x"),
        (2, good, "de", 0, "x"),
        (None, good, "en", 0, "x"),
        (3, None, None, 0, "x"),
        (4, "", "en", 0, "x"),
        (5, "   A\x0bB\x0cC\x1f", "", 0, "x"),
        (6, good.upper() + " 5%", "en", 0, "x"),
        (7, "same " * 200_000, "fr", 0, "x"),
        (1, "another text under a repeated id", "en", 0, "x"),
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, mask int, part string")
    labels = spark.createDataFrame(
        [(1, 1, 0), (1, 0, 1), (4, None, 1), (7, 0, None), (99, 1, 1)], "doc_id long, quality int, toxic int"
    )
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    found = document_filter_audit(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == by_sql(str(tmp_path))
    assert {(r.part, r.filter_order, r.step) for r in found if r.part == "fr"} and len(found) == 4 * 600


def test_no_documents(spark):
    documents = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(document_failures(documents, labels)).count() == 0
