"""A release holds every report, agrees with SQL and appears as a whole or not at all."""

from __future__ import annotations

import os

import duckdb
import pytest

from contrail.jobs.release import publish_reports
from contrail.plans import published


@pytest.mark.parametrize("tables", ["odd"])
def test_release_agrees_with_sql_and_failures_publish_nothing(spark, data_root, tmp_path, monkeypatch, tables):
    extract, site = os.path.join(data_root, tables), str(tmp_path / "site")
    got = [tuple(r) for r in publish_reports(spark, extract, site).collect()]
    con = duckdb.connect()
    for table in ("flight_records", "t100_market", "p12_income", "market_lines"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{extract}/{table}.parquet'")
    expected = con.execute(published.PUBLISHED_TOTALS_SQL).fetchall()
    assert [r[:2] for r in got] == [r[:2] for r in expected]
    assert [r[2] for r in got] == pytest.approx([r[2] for r in expected])
    release, = os.listdir(f"{site}/releases")
    assert sorted(os.listdir(f"{site}/releases/{release}")) == sorted(published.ALL_CARRIERS)

    def broken(*_):
        raise OSError("disk full")

    monkeypatch.setattr(published, "write_income_reports", broken)
    with pytest.raises(OSError, match="disk full"):
        publish_reports(spark, extract, site)
    assert [tuple(r) for r in published.current_release(spark, site).collect()] == got


def test_totals_that_disagree_stop_the_release():
    fine = dict.fromkeys(published.ALL_CARRIERS, (2, 10.0, 10.0))
    published.check_shared_totals(fine)
    published.check_shared_totals(dict.fromkeys(published.ALL_CARRIERS, (0, None, None)))
    with pytest.raises(ValueError, match="nothing is published"):
        published.check_shared_totals(fine | {"cancellations_by_state": (2, 9.0, 9.0)})
