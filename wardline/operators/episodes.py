"""Care episodes and readmission chains: per-patient groupings of encounters.

Both avoid holding a patient's whole history in one task: the per-patient
ordered scans are running aggregates over (patient, day) buckets, see
:mod:`wardline.operators.prefix`.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.clinical import MICROS_PER_DAY
from wardline.operators.prefix import running_aggregate
from wardline.session import shared_dir

_FAR = 2**62


def care_episodes(
    encounters: DataFrame,
    is_admission: Column,
    bucket_width_us: int = MICROS_PER_DAY,
) -> DataFrame:
    """Merge each patient's overlapping or touching encounters into episodes.

    An encounter spans [START, end] with end the later of START and STOP (START
    when STOP is null); rows with null START are left out. A row opens a new
    episode when it starts after every earlier-starting row of the patient has
    ended. Returns patient_id, episode_start, episode_end, encounters and
    admissions per episode.
    """
    start = F.unix_micros(F.col("START"))
    end = F.greatest(start, F.coalesce(F.unix_micros(F.col("STOP")), start))
    base = encounters.where(F.col("START").isNotNull()).select(
        F.col("PATIENT").alias("patient_id"),
        start.alias("__start"),
        end.alias("__end"),
        F.coalesce(is_admission, F.lit(False)).alias("__adm"),
    )
    # Pass 1: the latest end among strictly earlier starts (a query point per
    # row sorts before the encounter points at the same instant).
    points = base.select(
        "patient_id",
        "__start",
        "__end",
        "__adm",
        F.explode(F.array(F.lit(0), F.lit(1))).alias("__tie"),
    ).withColumn("__bucket", F.floor(F.col("__start") / F.lit(bucket_width_us)))
    prev = running_aggregate(
        points,
        keys=["patient_id"],
        bucket="__bucket",
        order=[F.col("__start"), F.col("__tie")],
        measures=[("__prev_end", "max", F.when(F.col("__tie") == 1, F.col("__end")))],
    ).where(F.col("__tie") == 0)
    flagged = prev.withColumn(
        "__opens", F.col("__prev_end").isNull() | (F.col("__start") > F.col("__prev_end"))
    )
    # Pass 2: each row's episode starts at the latest opening start so far.
    tagged = running_aggregate(
        flagged,
        keys=["patient_id"],
        bucket="__bucket",
        order=[F.col("__start")],
        measures=[("__episode", "max", F.when(F.col("__opens"), F.col("__start")))],
    )
    return tagged.groupBy("patient_id", "__episode").agg(
        F.timestamp_micros(F.min("__start")).alias("episode_start"),
        F.timestamp_micros(F.max("__end")).alias("episode_end"),
        F.count(F.lit(1)).cast("bigint").alias("encounters"),
        F.count_if(F.col("__adm")).cast("bigint").alias("admissions"),
    ).drop("__episode")


def next_admission(
    admissions: DataFrame, window_days: int = 30, bucket_width_us: int = MICROS_PER_DAY
) -> DataFrame:
    """Each admission's link: the same patient's admission with the earliest
    START in (STOP, STOP + window], ties by smaller Id; null when none.

    A forward as-of lookup done as a running minimum over starts in
    descending time (queries sort before starts at the same instant, so a
    start exactly at discharge is not taken).
    """
    start = F.unix_micros(F.col("START"))
    stop = F.unix_micros(F.col("STOP"))
    key = F.struct(start.alias("s"), F.col("Id").alias("id"))
    points = F.array(
        F.when(start.isNotNull(), F.struct(start.alias("ts"), F.lit(1).alias("tie"), key.alias("val"))),
        F.when(stop.isNotNull(), F.struct(stop.alias("ts"), F.lit(0).alias("tie"), F.lit(None).cast(key_type()).alias("val"))),
    )
    exploded = admissions.select(
        "Id", "PATIENT", stop.alias("__stop"), F.explode(F.filter(points, lambda p: p.isNotNull())).alias("p")
    ).select(
        "Id",
        "PATIENT",
        "__stop",
        F.col("p.ts").alias("__ts"),
        F.col("p.tie").alias("__tie"),
        F.col("p.val").alias("__val"),
        (-F.floor(F.col("p.ts") / F.lit(bucket_width_us))).alias("__bucket"),
    )
    running = running_aggregate(
        exploded,
        keys=["PATIENT"],
        bucket="__bucket",
        order=[F.col("__ts").desc(), F.col("__tie").asc()],
        measures=[("__next", "min", F.col("__val"))],
    )
    horizon = F.col("__stop") + F.lit(window_days * MICROS_PER_DAY)
    return running.where(F.col("__tie") == 0).select(
        "Id",
        F.when(F.col("__next.s") <= horizon, F.col("__next.id")).alias("next_id"),
    )


def key_type() -> str:
    return "struct<s:bigint,id:string>"


def readmission_chains(
    admissions: DataFrame, window_days: int = 30, bucket_width_us: int = MICROS_PER_DAY
) -> DataFrame:
    """Group admissions into chains: connected groups of next-readmission links.

    Components are found by pointer jumping (each round follows twice as many
    links, so rounds grow with the log of the longest chain), carrying the
    smallest (START, Id) seen along the way so that even a cycle (possible
    only with discharges before admission) gets one canonical root. Each
    round's result is checkpointed to the shared folder to cut lineage.
    Returns encounter_id, patient_id, chain_id, chain_length and position.
    """
    spark = admissions.sparkSession
    shared_dir(spark)
    base = admissions.select("Id", "PATIENT", "START")
    links = next_admission(admissions, window_days, bucket_width_us)
    key = F.struct(F.coalesce(F.unix_micros(F.col("START")), F.lit(_FAR)).alias("s"), F.col("Id").alias("id"))
    nodes = (
        base.join(links, "Id", "left")
        .select(
            F.col("Id").alias("node"),
            F.when(F.col("next_id").isNull() | (F.col("next_id") == F.col("Id")), F.col("Id"))
            .otherwise(F.col("next_id"))
            .alias("ptr"),
            key.alias("low"),
        )
        .checkpoint()
    )
    longest = base.groupBy("PATIENT").count().agg(F.max("count")).first()[0] or 1
    max_rounds = max(1, math.ceil(math.log2(longest)) + 1)
    for _ in range(max_rounds):
        hop = nodes.select(F.col("node").alias("__n"), F.col("ptr").alias("__p"), F.col("low").alias("__l"))
        stepped = nodes.join(hop, nodes["ptr"] == hop["__n"], "left")
        settled = stepped.where(F.col("__p").isNotNull() & (F.col("__p") != F.col("ptr"))).limit(1).count() == 0
        nodes = stepped.select(
            "node",
            F.coalesce(F.col("__p"), F.col("ptr")).alias("ptr"),
            F.least(F.col("low"), F.col("__l")).alias("low"),
        ).checkpoint()
        if settled:
            break
    ends = nodes.select(F.col("node").alias("__n"), F.col("low").alias("root"))
    rooted = nodes.join(ends, nodes["ptr"] == ends["__n"], "left").select("node", "root")
    members = base.join(rooted, base["Id"] == rooted["node"], "inner")
    size = members.groupBy("root").agg(F.count(F.lit(1)).alias("chain_length"), F.min(key).alias("__first"))
    chained = members.join(size, "root", "inner")
    chained = chained.withColumn("__s", F.coalesce(F.unix_micros(F.col("START")), F.lit(_FAR))).withColumn(
        "__bucket", F.floor(F.col("__s") / F.lit(bucket_width_us))
    )
    positioned = running_aggregate(
        chained,
        keys=["root"],
        bucket="__bucket",
        order=[F.col("__s"), F.col("Id")],
        measures=[("position", "sum", F.lit(1))],
    )
    return positioned.select(
        F.col("Id").alias("encounter_id"),
        F.col("PATIENT").alias("patient_id"),
        F.col("__first.id").alias("chain_id"),
        F.col("chain_length").cast("bigint"),
        F.col("position").cast("bigint"),
    )
