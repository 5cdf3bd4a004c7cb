"""Customer reports and export checks on made-up subscriber records."""

import csv
import datetime as dt
import logging
import math
import random

import pytest
from pyspark.sql import functions as F

from tabspark.operators.ranking import numbered
from tabspark.plans import customer_reports as J
from tabspark.plans import export_checks
from tabspark.sources import telco

TEXT = [c for c in telco.CATEGORICAL_COLUMNS if c != "Contract"]
SCHEMA = "customerID string, source_file string, ingested_at timestamp, SeniorCitizen int, tenure long, MonthlyCharges double, TotalCharges string, Contract string, Churn string, " + ", ".join(f"{c} string" for c in TEXT)


@pytest.fixture(scope="module")
def records():
    """Invented records: customers exported up to three times, some repeated, some without tenure, charge or churn."""
    rng, rows = random.Random(6), []
    for i in range(400):
        for _ in range(rng.randint(1, 3)):
            tenure, contract = rng.choice([None, *range(20)]), rng.choice(["Monthly", " Two year", None])
            churn = rng.choice(["Yes", "No"]) if rng.random() < 0.3 else "Yes" if (tenure or 0) < 6 else "No"
            at = dt.datetime(2026, rng.choice([1, 2, 5, 8, 9]), 3)
            rows.append((f"c{i}", rng.choice("ab"), at, 0, tenure, rng.choice([None, 20.0, 55.5, 90.0]), " ", contract, rng.choice([churn] * 9 + [None]), *["x"] * len(TEXT)))
    return rows + rows[:40]


@pytest.fixture(scope="module")
def folder(spark, records, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("subscribers"))
    spark.createDataFrame(records, SCHEMA).repartition(5).write.parquet(f"{path}/subscribers.parquet")
    return path


def current(records):
    """Latest record of each customer as a dict."""
    names = [c.split()[0] for c in SCHEMA.split(", ")]
    lowest = lambda v: (v is not None, v)
    out = {}
    for row in records:
        r = dict(zip(names, row, strict=True))
        r["Contract"] = r["Contract"] and r["Contract"].strip()
        key = lambda r: tuple(lowest(r[c]) for c in ("SeniorCitizen", "tenure", "MonthlyCharges", "Churn", "Contract"))
        old = out.get(r["customerID"])
        when = lambda r: (r["ingested_at"], r["source_file"])
        if old is None or when(r) > when(old) or (when(r) == when(old) and key(r) < key(old)):
            out[r["customerID"]] = r
    return out


def test_retention_curve(spark, folder, records):
    left = [r for r in current(records).values() if r["tenure"] is not None and r["Churn"]]
    want = {}
    for contract in {r["Contract"] for r in left}:
        survival, group = 1.0, [r for r in left if r["Contract"] == contract]
        for t in sorted({r["tenure"] for r in group}):
            at_risk, churned = sum(r["tenure"] >= t for r in group), sum(r["tenure"] == t and r["Churn"] == "Yes" for r in group)
            survival *= 1 - churned / at_risk
            want[contract, t] = at_risk, churned, survival
    got = {(r.Contract, r.tenure): (r.at_risk, r.churned, r.survival) for r in J.retention_curve_by_contract(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_retention_list(spark, folder, records, tmp_path):
    got = J.retention_list(spark, folder, str(tmp_path / "out")).orderBy("position").collect()
    now = current(records)
    assert {r.customerID for r in got} == {k for k, r in now.items() if r["Churn"] == "No"} and len({r.customerID for r in got}) == len(got)
    assert all(r.MonthlyCharges == now[r.customerID]["MonthlyCharges"] for r in got)
    order = [(r.revenue_at_risk is None, -(r.revenue_at_risk or 0), r.customerID) for r in got]
    assert order == sorted(order) and [r.position for r in got] == list(range(1, len(got) + 1))
    assert all(r.revenue_at_risk == pytest.approx(r.proba * r.MonthlyCharges) for r in got if r.MonthlyCharges is not None)
    written = [line.split(",")[0] for part in sorted((tmp_path / "out" / "list").glob("part-*")) for line in part.read_text().splitlines()[1:]]
    assert written == [r.customerID for r in got]


def test_numbers_along_a_whole_table(spark, tmp_path):
    rows = spark.range(5000).select(((F.col("id") * 7919) % 5003).alias("x")).repartition(7)
    got = numbered(rows, [F.desc("x")], str(tmp_path / "rows")).orderBy("position").collect()
    assert [r.x for r in got] == sorted((i * 7919 % 5003 for i in range(5000)), reverse=True) and [r.position for r in got] == list(range(1, 5001))
    assert numbered(rows.limit(0), [F.desc("x")], str(tmp_path / "none")).count() == 0


def test_exports_are_checked_against_the_saved_baseline(spark, folder, tmp_path, caplog):
    # Made-up exports: an unknown contract, a tenure out of range, text for a number, a file without records.
    files = {
        "a.csv": [["tenure", "Contract", "Churn"], ["3", "Monthly", "Yes"], ["500", " Two year ", ""], ["soon", "monthly", "No"]],
        "b.csv": [["Contract", "TotalCharges"]],
    }
    (tmp_path / "new").mkdir()
    for name, lines in files.items():
        with open(tmp_path / "new" / name, "w", newline="") as file:
            csv.writer(file).writerows(lines)
    with caplog.at_level(logging.WARNING):
        rows = export_checks.check_exports_against_baseline(spark, folder, str(tmp_path / "new"), str(tmp_path / "out")).collect()
    got = {(r.file_path, r.column): (r.absent, r.rows, r.missing, r.unseen) for r in rows}
    assert len(rows) == len(got) == 2 * len(telco.DATA_COLUMNS)
    assert got["a.csv", "tenure"] == (False, 3, 1, 1)
    assert got["a.csv", "Contract"] == (False, 3, 0, 1)
    assert got["a.csv", "Churn"] == (False, 3, 1, 0)
    assert got["a.csv", "gender"] == (True, 3, 3, 0)
    assert got["b.csv", "Contract"] == (False, 0, 0, 0) and got["b.csv", "tenure"] == (True, 0, 0, 0)
    assert "a.csv" in caplog.text and "b.csv" in caplog.text

    # The saved baseline alone decides: with no known total charge, every one is unseen.
    with open(tmp_path / "new" / "b.csv", "a") as file:
        file.write("Monthly,12\n")
    again = export_checks.check_exports(spark, str(tmp_path / "new"), str(tmp_path / "out" / "baseline"), str(tmp_path / "second"))
    assert again.where("file_path = 'b.csv' and column = 'TotalCharges'").first().unseen == 1
