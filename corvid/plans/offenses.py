"""Sets of offenses that occur in the same beat on the same day, and whether more often than chance."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.functions.timeparse import date_utc
from corvid.plans.hourly import normalised_offense, with_event_time
from corvid.session import fresh_dir
from corvid.sources.tables import read_table


def offense_sets(docs: DataFrame, share: float = 0.005) -> DataFrame:
    """``offenses``, ``N``, ``lift`` of each set of two or more offenses found in at least ``share`` of the groups.

    A group is the different offenses of one beat and UTC day, compared without case and surrounding
    spaces; documents without a readable time take no part.  ``N`` counts the groups with the whole set, and
    ``lift`` divides their share by what independent offenses would give.
    """
    spark, path = docs.sparkSession, fresh_dir(docs.sparkSession, "offense-groups")
    timed = with_event_time(docs.select("beat", "offense", "cdatetime")).where("event_time is not null")
    # The offenses of a day are few kinds, however many documents there are.
    timed.groupBy("beat", date_utc("event_time").alias("day")).agg(F.collect_set(normalised_offense()).alias("items")).select("items").write.parquet(path)
    groups = spark.read.parquet(path)
    n_groups = groups.count()
    if not n_groups:
        return spark.createDataFrame([], "offenses array<string>, N long, lift double")
    # The miner rounds its threshold up, so it gets a slightly lower one and the exact test follows.
    found = FPGrowth(minSupport=share * (1 - 1e-9)).fit(groups).freqItemsets.where(F.col("freq") >= share * n_groups - 1e-6)
    sets = found.select(F.array_sort("items").alias("offenses"), F.col("freq").alias("N"))
    single = sets.where(F.size("offenses") == 1).select(F.col("offenses")[0].alias("offense"), (F.col("N") / n_groups).alias("alone"))
    # Each part of a frequent set is frequent itself, so every single share is there.
    parts = sets.where(F.size("offenses") > 1).select("*", F.explode("offenses").alias("offense")).join(single, "offense")
    return parts.groupBy("offenses", "N").agg((F.first("N") / n_groups / F.product("alone")).alias("lift"))


def offenses_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offense sets of all incident documents, found in at least 0.5 % of the beats' days."""
    return offense_sets(read_table(spark, tables_dir, "incident_docs"))
