"""Failure risks against the failures that followed."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from conftest import table_rows
from tributary.operators import drive_risk
from tributary.plans import reports

AS_OF, UNTIL = "2023-05-31", "2023-06-30"


def test_every_drive_in_use_has_a_risk(spark, folder):
    rows = table_rows(folder, "drive_days")
    failures = [(row["serial_number"], row["date"]) for row in rows if row["failure"] == "1" and row["date"] is not None]
    gone = {drive for drive, day in failures if day <= AS_OF}
    soon = {drive for drive, day in failures if AS_OF < day <= UNTIL}
    risks = [tuple(row) for row in reports.drive_failure_risk(spark, folder).collect()]
    assert len(risks) == len(dict(risks)) and dict(risks).keys() == {row["serial_number"] for row in rows if row["date"] == AS_OF} - gone
    assert all(0 <= risk <= 1 for _, risk in risks)
    share = sum(drive in soon for drive, _ in risks) / len(risks)
    error = sum((risk - (drive in soon)) ** 2 for drive, risk in risks) / len(risks)
    assert error <= share * (1 - share) + 0.01
    found = reports.drive_risk_quality(spark, folder).first()
    assert (found.drives, found.failures) == (len(risks), sum(drive in soon for drive, _ in risks))
    assert found.squared_error == pytest.approx(error) and found.base_error == pytest.approx(share * (1 - share))


def test_a_telling_attribute_is_learned_from_the_past_alone(spark):
    # Made-up drives: those with many reallocated sectors mostly fail within weeks.
    rng = random.Random(3)
    rows = []
    for k in range(1200):
        bad = rng.random() < 0.2
        ends = rng.randrange(91) if rng.random() < (0.8 if bad else 0.02) else None
        for day in range(0, 91) if ends is None else range(ends + 1):
            if day % 10 == 0 or day in (ends, 60):
                rows.append((drive_risk.days_after("2023-04-01", day), f"d{k}", "1" if day == ends else "0",
                             str(rng.randrange(50, 500) if bad else rng.randrange(5)), rng.choice(["n/a", None, "100"]), "30", None))
    days = spark.createDataFrame(rows, "date string, serial_number string, failure string, smart_5_raw string, smart_9_raw string, smart_194_raw string, smart_197_raw string")
    model = drive_risk.train(days, AS_OF)
    assert drive_risk.quality(model, days, AS_OF).first().auc > 0.8
    later = days.where(F.col("date") <= AS_OF)
    risks = {row.serial_number: row.risk for row in drive_risk.score(model, days, AS_OF).collect()}
    assert risks == pytest.approx({row.serial_number: row.risk for row in drive_risk.score(drive_risk.train(later, AS_OF), later, AS_OF).collect()})
    with pytest.raises(ValueError, match="nothing to learn"):
        drive_risk.train(days, "2023-04-05")
