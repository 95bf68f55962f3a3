"""Tables kept current by streams."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from wardline.operators.cohort import clinical_counts
from wardline.plans.dataset import readmission_dataset
from wardline.session import run_dir
from wardline.sources.raw import read_raw_tables
from wardline.streaming import incremental, streams


def _files(path: str) -> Counter:
    """Number of files in each partition of a table."""
    return Counter(f.parent.name for f in Path(path).rglob("*.parquet"))


def test_child_counts_survive_a_restart_in_few_files(spark):
    root = run_dir(spark, "counts-test")
    sources = {}
    for table in ("conditions", "medications", "procedures"):
        sources[table] = (f"{root}/{table}", "ENCOUNTER string")
    for start in (0, 30):
        for n, (folder, _) in enumerate(sources.values(), 1):
            ids = [(f"e{i}",) for i in range(start, start + 60) for _ in range(n)] + [(None,)]
            spark.createDataFrame(ids, "ENCOUNTER string").repartition(3).write.mode("append").parquet(folder)
        query = streams.start_child_counts_stream(spark, sources, f"{root}/table", f"{root}/checkpoint", buckets=2, max_files=3)
        query.processAllAvailable()
        query.stop()
        # One file per bucket, however many tasks counted.
        assert set(_files(f"{root}/table").values()) == {1}
    found = {r[0]: tuple(r)[1:] for r in streams.read_counts_table(spark, f"{root}/table").collect()}
    assert found == {f"e{i}": (2, 4, 6) if 30 <= i < 60 else (1, 2, 3) for i in range(90)}


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_an_update_adds_one_file_per_partition(spark, adaptive):
    path = run_dir(spark, "partitions-test")
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        incremental._overwrite_partitions(spark.range(0, 400, 1, 8).selectExpr("id", "id % 4 AS part"), path, ["part"])
        assert spark.conf.get("spark.sql.adaptive.enabled") == adaptive
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert list(_files(path).values()) == [1] * 4
    assert spark.read.parquet(path).count() == 400


def test_counts_in_place_of_the_child_tables(spark):
    tables = read_raw_tables(spark, data_dir("sf0.001"))
    counts = clinical_counts({t: tables[t] for t in ("conditions", "medications", "procedures")})
    counted = {"patients": tables["patients"], "encounters": tables["encounters"], "clinical_counts": counts}
    got, want = (sorted(map(str, readmission_dataset(t).collect())) for t in (counted, tables))
    assert got == want and got


def test_a_merged_batch_is_read_once(spark):
    tables = read_raw_tables(spark, data_dir("sf0.001"))
    encounters = tables["encounters"]
    first, other = [r.PATIENT for r in encounters.select("PATIENT").distinct().orderBy("PATIENT").limit(2).collect()]
    # The second batch delivers the first patient's encounters again, as another patient's.
    moved = encounters.where(F.col("PATIENT") == first).withColumn("PATIENT", F.lit(other))
    rows = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def counted(_):
        rows.add(1)
        return True

    root = run_dir(spark, "merge-test")
    table, store = f"{root}/table", f"{root}/store"
    for number, batch in enumerate((encounters, moved)):
        incremental.merge_encounters(spark, table, store, batch.where(counted("Id")), tables, number, buckets=2)
    assert rows.value == encounters.count() + moved.count()
    newest = encounters.where(F.col("PATIENT") != first).unionByName(moved)
    want = readmission_dataset({**tables, "encounters": newest}).collect()
    assert sorted(map(str, incremental.read_dataset_table(spark, table).collect())) == sorted(map(str, want))
