"""Time from discharge to the next admission, with deaths and the end of the records.

A plain rate counts patients who died or whose records end as if they had stayed well. The
product-limit estimate only counts a stay as long as it was followed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.functions.clinical import MICROS_PER_DAY
from wardline.operators.cohort import is_admission
from wardline.operators.prefix import running_aggregate
from wardline.session import use_utc
from wardline.sources.raw import read_raw


def followed_stays(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """(encounter_class, day, readmitted) for every admission with a discharge.

    ``day`` is the day after discharge, rounded up, on which the patient's next admission
    starts, or else the number of whole days until the patient's death or the last start in
    ``encounters``, at least 0. The stay itself counts as next if it starts after its end.
    """
    last = encounters.agg(F.max(F.unix_micros("START"))).first()[0]
    stays = encounters.where(is_admission()).select("ENCOUNTERCLASS", "PATIENT", "START", "STOP")
    start, stop = F.unix_micros("START"), F.unix_micros("STOP")
    # Read backwards in time, the least start so far is the next admission. At one instant a
    # discharge comes first, so that it only sees later starts.
    point = lambda time, tie: F.when(time.isNotNull(), F.struct(time.alias("time"), F.lit(tie).alias("tie")))
    both = F.filter(F.array(point(stop, 0), point(start, 1)), lambda p: p.isNotNull())
    points = stays.select("ENCOUNTERCLASS", "PATIENT", F.explode(both).alias("p")).select("ENCOUNTERCLASS", "PATIENT", "p.*")
    points = points.withColumn("day", -F.floor(F.col("time") / F.lit(MICROS_PER_DAY)))
    begins = F.when(F.col("tie") == 1, F.col("time"))
    ends = running_aggregate(points, ["PATIENT"], "day", [F.desc("time"), "tie"], [("next", "min", begins)]).where("tie = 0")

    deaths = patients.select(F.col("Id").alias("PATIENT"), F.unix_micros(F.col("DEATHDATE").cast("timestamp")).alias("death"))
    until = F.least(F.lit(last), "death") - F.col("time")
    day = F.when(F.col("next").isNotNull(), F.ceil((F.col("next") - F.col("time")) / F.lit(MICROS_PER_DAY))).otherwise(
        F.greatest(F.floor(until / F.lit(MICROS_PER_DAY)), F.lit(0))
    )
    return ends.drop("day").join(deaths, "PATIENT", "left").select(
        F.col("ENCOUNTERCLASS").alias("encounter_class"), day.cast("bigint").alias("day"), F.col("next").isNotNull().alias("readmitted")
    )


def readmission_curve(stays: DataFrame) -> DataFrame:
    """The share readmitted by each day with a readmission, per encounter class.

    The running sums are over one row per class and day, so they stay small at any size.
    """
    days = stays.groupBy("encounter_class", "day").agg(
        F.count("*").alias("stays"), F.count_if("readmitted").alias("readmissions")
    )
    upwards = Window.partitionBy("encounter_class").orderBy("day")
    days = days.withColumn("at_risk", F.sum("stays").over(Window.partitionBy("encounter_class").orderBy(F.desc("day"))))
    share = 1 - F.product(1 - F.col("readmissions") / F.col("at_risk")).over(upwards)
    return (
        days.withColumn("readmitted_share", share)
        .where("readmissions > 0")
        .select("encounter_class", "day", "at_risk", "readmissions", "readmitted_share")
    )


def run_time_to_readmission_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission curves over the raw tables."""
    use_utc(spark)
    patients = read_raw(spark, data_dir, "patients", {"Id": "string", "DEATHDATE": "date"})
    return readmission_curve(followed_stays(read_raw(spark, data_dir, "encounters"), patients))


TIME_TO_READMISSION_CURVE_SQL = """
WITH a AS (SELECT * FROM encounters WHERE ENCOUNTERCLASS IN ('inpatient', 'emergency')),
f AS (
    SELECT a.ENCOUNTERCLASS AS c, epoch_us(a.STOP) AS stop,
           (SELECT min(epoch_us(b.START)) FROM a b WHERE b.PATIENT = a.PATIENT AND b.START > a.STOP) AS nxt,
           least((SELECT max(epoch_us(START)) FROM encounters), epoch_us(CAST(p.DEATHDATE AS TIMESTAMP))) AS fin
    FROM a LEFT JOIN patients p ON p.Id = a.PATIENT
    WHERE a.STOP IS NOT NULL
),
d AS (
    SELECT c, nxt IS NOT NULL AS again,
           CASE WHEN nxt IS NOT NULL THEN (nxt - stop + 86399999999) // 86400000000
                ELSE greatest(fin - stop, 0) // 86400000000 END AS day
    FROM f
),
n AS (
    SELECT c, day, count(*) FILTER (WHERE again) AS r,
           (SELECT count(*) FROM d x WHERE x.c = d.c AND x.day >= d.day) AS risk
    FROM d GROUP BY c, day
)
SELECT c AS encounter_class, CAST(day AS BIGINT) AS day, CAST(risk AS BIGINT) AS at_risk, CAST(r AS BIGINT) AS readmissions,
       1 - (SELECT product(1 - m.r / m.risk) FROM n m WHERE m.c = n.c AND m.day <= n.day) AS readmitted_share
FROM n WHERE r > 0
"""
