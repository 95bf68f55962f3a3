"""CSV exports: records with line breaks in files that are read in parts."""

from __future__ import annotations

import csv
import io
import random

import pytest

from wardline.sources.exports import read_export
from wardline.sources.raw import MissingColumnError, read_raw


def written_form(value):
    if value is None:
        return ""
    return '"' + value.replace('"', '""') + '"' if value == "" or any(c in value for c in ',"\n\r') else value


@pytest.mark.parametrize("part_bytes", [40, 300, 100_000])
def test_records_survive_any_split(spark, tmp_path, part_bytes):
    rng = random.Random(part_bytes)
    pieces = ["a", "é", ",", '"', "\n", "\r\n", " ", "\\", "1.0", "2020-01-01", '""', "null", "\n\n"]
    value = lambda: rng.choice([None, "", "".join(rng.choice(pieces) for _ in range(rng.randrange(1, 30)))])
    rows = [(str(i), value(), value()) for i in range(400)]
    folder = tmp_path / "t.csv"
    folder.mkdir()
    for f in range(2):
        text = "".join(",".join(map(written_form, r)) + "\n" for r in [("id", "odd name, here", "z"), *rows[f::2]])
        (folder / f"{f}.csv").write_bytes(text.encode())
        assert len(list(csv.reader(io.StringIO(text, newline="")))) == 201
    spark.conf.set("spark.sql.files.maxPartitionBytes", part_bytes)
    try:
        found = read_export(spark, str(folder))
        assert found.columns == ["id", "odd name, here", "z"]
        assert sorted(map(tuple, found.collect())) == sorted(rows, key=lambda r: r[0])
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_a_missing_column_is_named(spark, tmp_path):
    (tmp_path / "patients.csv").write_text("GENDER,Id\r\nF,1\r\n")
    assert read_raw(spark, str(tmp_path), "patients", ["Id", "GENDER"]).collect() == [("1", "F")]
    with pytest.raises(MissingColumnError, match="patients.*RACE"):
        read_raw(spark, str(tmp_path), "patients", ["Id", "RACE"])
