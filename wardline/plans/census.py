"""How many inpatient and emergency stays are under way, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.operators.cohort import is_admission
from wardline.session import use_utc
from wardline.sources.raw import read_raw

CLASSES = ("inpatient", "emergency")
_DAY = 24 * 3600 * 1_000_000
_UNTIL_NOW = (Window.unboundedPreceding, Window.currentRow)
_BEFORE = (Window.unboundedPreceding, -1)


def hospital_census(encounters: DataFrame) -> DataFrame:
    """Admissions, mean and most stays under way per class and UTC day.

    A stay lasts from START up to, not including, STOP; one that ends before it lasts any time
    is left out. Every day from the first START to the last STOP has a row for both classes.
    ``open_stays`` counts the rows without a STOP that started by then, which count nowhere
    else. Without any stay there are no rows.

    Starts and ends are added up per moment and then per hour. Only the hours, whose number
    depends on the calendar and not on the rows, are put in one order per class.
    """
    rows = encounters.where(is_admission()).select(F.col("ENCOUNTERCLASS").alias("encounter_class"), "START", "STOP")
    stays = rows.where("STOP > START")
    ends = stays.agg(F.to_date(F.min("START")).alias("first"), F.to_date(F.max("STOP")).alias("last")).first()
    first, last = F.lit(ends.first).cast("date"), F.lit(ends.last).cast("date")

    change = F.explode(F.array(F.struct(F.col("START").alias("at"), F.lit(1).alias("n")), F.struct(F.col("STOP").alias("at"), F.lit(-1).alias("n"))))
    moments = stays.select("encounter_class", change.alias("c")).groupBy("encounter_class", F.unix_micros("c.at").alias("at")).agg(
        F.sum("c.n").alias("n"), F.count_if(F.col("c.n") > 0).alias("admissions")
    )
    hour = F.floor(F.col("at") / F.lit(_DAY // 24)).alias("hour")
    in_hour = Window.partitionBy("encounter_class", "hour").orderBy("at").rowsBetween(*_UNTIL_NOW)
    hours = moments.select("*", hour).withColumn("level", F.sum("n").over(in_hour)).groupBy("encounter_class", "hour").agg(
        F.sum("n").alias("n"),
        F.max("level").alias("most"),
        F.sum("admissions").alias("admissions"),
        # What the changes add to the time that stays last until the end of the day.
        F.sum(F.col("n") * (_DAY - F.pmod("at", F.lit(_DAY)))).alias("micros"),
        F.max(F.pmod("at", F.lit(_DAY)) == 0).alias("at_midnight"),
    )
    by_hour = Window.partitionBy("encounter_class").orderBy("hour").rowsBetween(*_BEFORE)
    days = hours.withColumn("most", F.col("most") + F.coalesce(F.sum("n").over(by_hour), F.lit(0))).groupBy(
        "encounter_class", F.date_from_unix_date(F.floor(F.col("hour") / 24).cast("int")).alias("day")
    ).agg(*[F.sum(c).alias(c) for c in ("n", "admissions", "micros")], F.max("most").alias("most"), F.max("at_midnight").alias("at_midnight"))
    opened = rows.where("STOP is null").groupBy("encounter_class", F.greatest(F.to_date("START"), first).alias("day")).agg(
        F.count("*").alias("opened")
    )

    calendar = encounters.sparkSession.createDataFrame([(c,) for c in CLASSES], "encounter_class string").select(
        "encounter_class", F.explode(F.sequence(first, last)).alias("day")
    )
    keys = ["encounter_class", "day"]
    filled = calendar.join(days, keys, "left").join(opened, keys, "left").fillna(0, ["n", "admissions", "micros", "opened"])
    by_day = Window.partitionBy("encounter_class").orderBy("day")
    before = F.coalesce(F.sum("n").over(by_day.rowsBetween(*_BEFORE)), F.lit(0))
    return filled.select(
        "day",
        "encounter_class",
        "admissions",
        (before + F.col("micros") / _DAY).alias("mean_stays"),
        # A change at midnight leaves no moment of the day with the stays of the day before.
        F.greatest(F.when(~F.coalesce("at_midnight", F.lit(False)), before), "most").alias("peak_stays"),
        F.sum("opened").over(by_day.rowsBetween(*_UNTIL_NOW)).alias("open_stays"),
    )


def run_hospital_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """The census over the whole encounters table."""
    use_utc(spark)
    return hospital_census(read_raw(spark, data_dir, "encounters", ["START", "STOP", "ENCOUNTERCLASS"]))


HOSPITAL_CENSUS_SQL = """
WITH found AS (
    SELECT ENCOUNTERCLASS AS encounter_class, START AS s, STOP AS e FROM encounters
    WHERE ENCOUNTERCLASS IN ('inpatient', 'emergency')
), stays AS (SELECT * FROM found WHERE e > s),
days AS (
    SELECT CAST(d AS DATE) AS day, d AS a, d + INTERVAL 1 DAY AS b, encounter_class
    FROM (SELECT unnest(generate_series(date_trunc('day', min(s)), date_trunc('day', max(e)), INTERVAL 1 DAY)) AS d FROM stays),
         (VALUES ('inpatient'), ('emergency')) AS c(encounter_class)
), parts AS (
    SELECT day, a, encounter_class, s, greatest(s, a) AS f, least(e, b) AS t
    FROM days JOIN stays USING (encounter_class) WHERE s < b AND e > a
), levels AS (
    -- The most stays are under way at a moment when one of them begins, or at the day's start.
    SELECT p.day, p.encounter_class, p.f, count(*) AS n
    FROM (SELECT DISTINCT day, encounter_class, f FROM parts) p
    JOIN parts q ON p.day = q.day AND p.encounter_class = q.encounter_class AND q.f <= p.f AND q.t > p.f
    GROUP BY ALL
)
SELECT d.day, d.encounter_class,
    (SELECT count(*) FROM parts p WHERE p.day = d.day AND p.encounter_class = d.encounter_class AND p.s >= p.a) AS admissions,
    coalesce((SELECT sum(epoch_us(t) - epoch_us(f)) FROM parts p WHERE p.day = d.day AND p.encounter_class = d.encounter_class), 0)
        / 86400000000.0 AS mean_stays,
    coalesce((SELECT max(n) FROM levels l WHERE l.day = d.day AND l.encounter_class = d.encounter_class), 0) AS peak_stays,
    (SELECT count(*) FROM found o WHERE o.e IS NULL AND o.s < d.b AND o.encounter_class = d.encounter_class) AS open_stays
FROM days d
"""
