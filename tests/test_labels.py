"""Labelling with two taxonomies: held-out accuracy, the laws of joined votes, and plain-Python versions."""

import collections
import os
import re

import numpy as np
import pytest
from grantscape.operators.vectors import vector_size
from tests.conftest import data_root


@pytest.fixture(scope="module")
def base():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="module")
def store(tmp_path_factory):
    return str(tmp_path_factory.mktemp("datasets"))


def rows(spark, base, table):
    return spark.read.parquet(f"{base}/{table}.parquet").collect()


def test_vectors_of_any_length(spark):
    from grantscape.operators.vectors import pooled_vectors

    table = spark.createDataFrame([("a", [float(i) for i in range(384)]), ("b", [1.0] * 384)], "term string, vector array<double>")
    words = spark.createDataFrame([(1, "a"), (1, "b"), (1, "b")], "id int, lower string")
    assert pooled_vectors(words, table, dim=vector_size(table)).first().vector == [i + 2.0 for i in range(384)]
    with pytest.raises(ValueError, match="between 1 and 384"):
        vector_size(table.union(spark.createDataFrame([("c", [1.0])], table.schema)))
