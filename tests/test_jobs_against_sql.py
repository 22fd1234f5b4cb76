"""Every job with a reference SQL statement returns what the statement returns.

The SQL runs in DuckDB over the same Parquet tables. Jobs are checked on the
smallest generated tables and on the odd tables (nulls, repeated rows and
repeated keys).
"""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from phrasescope.plans import (
     pages, split,
)
from phrasescope.plans.common import first_with_pair
from phrasescope.sources.tables import read_table


def _canon(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if isinstance(out[c].dtype, pd.DatetimeTZDtype):
            out[c] = out[c].dt.tz_convert("UTC").dt.tz_localize(None)
        if out[c].dtype == object:
            out[c] = out[c].map(lambda v: "|".join(map(str, v)) if isinstance(v, (list, np.ndarray)) else v)
    return out


def assert_same(expected: pd.DataFrame, got: pd.DataFrame) -> None:
    assert sorted(expected.columns) == sorted(got.columns)
    assert len(expected) == len(got)
    e, g = _canon(expected), _canon(got[list(expected.columns)])
    floats = [c for c in e.columns if pd.api.types.is_float_dtype(e[c]) or pd.api.types.is_float_dtype(g[c])]
    keys = [c for c in e.columns if c not in floats]
    if keys:
        e = e.sort_values(keys).reset_index(drop=True)
        g = g.sort_values(keys).reset_index(drop=True)
    for c in e.columns:
        if c in floats:
            np.testing.assert_allclose(g[c].astype(float), e[c].astype(float), rtol=1e-9, atol=1e-12, err_msg=c)
        else:
            same = (e[c].astype(str) == g[c].astype(str)) | (e[c].isna() & g[c].isna())
            assert same.all(), c


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in glob.glob(os.path.join(folder, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM '{f}'")
    return con


@pytest.fixture(scope="module")
def small_duck(small_tables):
    return _duck(small_tables)


@pytest.fixture(scope="module")
def odd_tables(data_dir):
    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    return folder


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_compat_ranking_against_chosen_backgrounds(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    found = pages.rank_pages_chosen_backgrounds_compat(spark, tables).toPandas()
    assert set(found.background) == set(pages.CHOSEN_BACKGROUND_COMPAT_SQL)
    for background, statement in pages.CHOSEN_BACKGROUND_COMPAT_SQL.items():
        expected = _duck(tables).sql(statement).df()
        own = found[found.background == background]
        assert own.bg_id.nunique() == 1 and sorted(own["rank"]) == list(range(1, len(own) + 1))
        assert_same(expected.drop(columns="rank"), own.drop(columns=["background", "bg_id", "rank"]))


def test_no_background_has_two_tokens(spark, small_tables):
    found = pages.rank_pages_chosen_backgrounds_compat(spark, small_tables, page_id=-1, file_id=-1, input_id=-1)
    assert found.select("background", "bg_id").distinct().count() == 3
    nothing = read_table(spark, small_tables, "typed_inputs").where("text IS NULL")
    assert first_with_pair(nothing, "input_id", "text") is None
    texts = spark.createDataFrame([(n, "one" if n < 150 else "one two") for n in range(200)], "k long, t string")
    assert first_with_pair(texts, "k", "t") == 150
