"""What counts as JSON, in every reader, and what runs and taxonomies with nothing usable give."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from grantscape.functions.text import is_json
from grantscape.sources.pages import page_coverage, page_rejects

# Bodies made up for the test.
BODIES = [(None, False), ("", False), ("  ", False), ("{", False), ('{"project":[]} trailing', False), ('{"project":[]}{"project":[]}', False), ('{"project":[]},{"project":[]}', False),
          ('{"project":[]}', True), (' {"a":1,"a":2} ', True), ("[1,2]", True), ('"text"', True), ("1", True)]


def test_is_json(spark):
    rows = spark.createDataFrame([(i, b) for i, (b, _) in enumerate(BODIES)], "i int, body string")
    assert {r.i: r.ok for r in rows.select("i", is_json(F.col("body")).alias("ok")).collect()} == {i: ok for i, (_, ok) in enumerate(BODIES)}


@pytest.fixture
def pages(spark):
    at = dt.datetime(2024, 5, 1)
    rows = [("projects", 1, i, at, 200, body) for i, (body, _) in enumerate(BODIES, 1)]
    rows += [("projects", 2, 1, at, 503, None), ("projects", 2, 2, at, 200, "<html>")]
    return spark.createDataFrame(rows, "endpoint string, run_id bigint, page int, fetched_at timestamp, status int, body string")


def test_rejects(pages):
    found = {r.page: r.reason for r in page_rejects(pages).where("run_id = 1").collect()}
    assert found == {1: "no_body", **{i: "bad_json" for i in range(2, 8)}, 9: "missing_key", 10: "missing_key", 11: "missing_key", 12: "missing_key"}


def test_a_run_whose_every_fetch_failed_has_its_row(pages):
    row = page_coverage(pages).where("run_id = 2").first()
    assert (row.total_pages, row.stop_page, row.n_kept, row.n_records, row.n_missing) == (None, None, 0, 0, 1)
