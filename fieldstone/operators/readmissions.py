"""Readmission rates of hospital stays by disease cohort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def day_number(yyyymmdd: Column) -> Column:
    """Days since 1970-01-01 of a date written as an integer; NULL for a date no calendar has."""
    return F.unix_date(F.try_to_timestamp(yyyymmdd.cast("string"), F.lit("yyyyMMdd")).cast("date"))


def readmission_rates(visits: DataFrame, members: DataFrame, rules: DataFrame, days: int = 30) -> DataFrame:
    """Per cohort: discharged stays, and those whose patient is admitted again within ``days`` days.

    ``members`` lists ``visit_number`` and ``disease_id``. Admissions are
    reduced to one row per patient and day and looked up by patient and period,
    so a stay meets at most ``2 * (days + 1)`` rows, however often its patient
    is admitted.
    """
    stays = (visits.groupBy("visit_number", "patient_id")
             .agg(F.min(day_number(F.col("admission_date"))).alias("admitted"),
                  F.max(day_number(F.col("discharge_date"))).alias("discharged")))
    period = lambda day: F.floor(day / (days + 1))
    admissions = (stays.where(F.col("admitted").isNotNull()).groupBy(F.col("patient_id").alias("patient"), "admitted")
                  .agg(F.min("visit_number").alias("low"), F.max("visit_number").alias("high"))
                  .withColumn("at", period(F.col("admitted"))))
    left = stays.where(F.col("discharged").isNotNull()).drop("admitted")
    end = F.col("discharged") + days
    wanted = left.withColumn("period", F.explode(F.array_distinct(F.array(period(F.col("discharged")), period(end)))))
    again = (wanted.join(admissions, (F.col("patient_id") == F.col("patient")) & (F.col("period") == F.col("at"))
                         & F.col("admitted").between(F.col("discharged"), end)
                         & ((F.col("low") != F.col("visit_number")) | (F.col("high") != F.col("visit_number"))), "left_semi")
             .select("visit_number", "patient_id").distinct().withColumn("again", F.lit(1)))
    judged = left.join(again, ["visit_number", "patient_id"], "left")
    return (members.select("visit_number", "disease_id").distinct().join(judged, "visit_number")
            .groupBy("disease_id").agg(F.count(F.lit(1)).alias("discharges"), F.count("again").alias("readmitted"))
            .join(rules.select("disease_id", "disease_name"), "disease_id")
            .select("disease_id", "disease_name", "discharges", "readmitted",
                    (F.col("readmitted") / F.col("discharges")).alias("rate")))
