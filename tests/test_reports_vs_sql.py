"""Every named report equals its independently written DuckDB SQL on the small tables
and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, data_root, duck
from tillwise.plans import reports
from tillwise.plans.report_sql import REPORT_SQL

FUNCTIONS = {name: getattr(reports, name if name != "price_purchases" else "price_purchases_report")
             for name in REPORT_SQL}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_report_matches_sql(spark, name, folder):
    data_dir = f"{data_root()}/{folder}"
    df = FUNCTIONS[name](spark, data_dir)
    got = [tuple(r) for r in df.collect()]
    rel = duck(data_dir).sql(REPORT_SQL[name])
    assert list(df.columns) == [c for c in rel.columns]
    assert_same_rows(got, rel.fetchall())
