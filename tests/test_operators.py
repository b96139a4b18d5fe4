"""Flat operators against their reference SQL, on clean and on dirty tables."""

from __future__ import annotations

import os

import pytest

from landbook import jobs
from landbook.operators import sql
from oracle import assert_same, duck

JSON_COLUMNS = {"node_json": (1,)}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", sql.names())
def test_operator_matches_reference_sql(spark, folder, con, name):
    df = getattr(jobs, name)(spark, folder)
    assert_same(df, con, sql.load(name), json_columns=JSON_COLUMNS.get(name, ()))
