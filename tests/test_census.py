"""The daily census of stays."""

from __future__ import annotations

import datetime as dt

from conftest import assert_same_rows, data_dir

from wardline.plans import census


def _at(day, hour=0):
    return dt.datetime(2020, 1, day, hour, tzinfo=dt.timezone.utc)


def _census(spark, rows):
    found = census.hospital_census(spark.createDataFrame(rows, "ENCOUNTERCLASS string, START timestamp, STOP timestamp"))
    return {(r.encounter_class, r.day.day): tuple(r)[2:] for r in found.collect()}


def test_census_matches_its_statement(spark):
    assert_same_rows(census.run_hospital_census(spark, data_dir("sf0.01")), census.HOSPITAL_CENSUS_SQL, "sf0.01")


def test_stays_count_while_they_last(spark):
    got = _census(
        spark,
        [
            ("inpatient", _at(2, 12), _at(4)),
            ("inpatient", _at(2, 6), _at(2, 12)),  # ends as the other begins
            ("inpatient", _at(3, 0), _at(3, 6)),
            ("inpatient", _at(1), None),
            ("inpatient", _at(3), _at(3)),
            ("ambulatory", _at(1), _at(9)),
        ],
    )
    assert got == {
        ("inpatient", 2): (2, 0.75, 1, 1),
        ("inpatient", 3): (1, 1.25, 2, 1),
        ("inpatient", 4): (0, 0.0, 0, 1),
        **{("emergency", d): (0, 0.0, 0, 0) for d in (2, 3, 4)},
    }


def test_no_stays_give_no_rows(spark):
    assert _census(spark, [("inpatient", _at(1), None)]) == {}
