"""Handing the clients of trainers who have left to their colleagues."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubhouse.defaults import LIVE_SUBSCRIPTION
from clubhouse.functions.ranking import grouped_positions
from clubhouse.operators.lifecycle import JobResult
from clubhouse.session import materialize
from clubhouse.tables import Tables


def _free_places(trainers: DataFrame, wanted: DataFrame) -> DataFrame:
    """As many places as each specialization wants, numbered in the order in which they fill up.

    A trainer with ``load`` clients has places load, load + 1, ..., and the lowest place of all
    fills first. Levelling the loads of the j least busy trainers takes everyone to
    (wanted + their loads) / j; the lowest such level over all j is the one reached."""
    busier = Window.partitionBy("specialization").orderBy("load", "trainer_id")
    in_group = F.col("specialization").eqNullSafe(F.col("wanted_in"))
    level = F.ceil((F.col("wanted") + F.sum("load").over(busier)) / F.row_number().over(busier))
    levels = trainers.join(wanted, in_group).withColumn("level", level)
    reached = levels.groupBy("wanted_in").agg(F.min("level").alias("reached"))
    places = trainers.join(reached, in_group).filter("load < reached").withColumn("place", F.explode(F.sequence("load", F.col("reached") - 1)))
    return grouped_positions(places.select("specialization", "trainer_id", "place"), "specialization", ["place", "trainer_id"], "turn")


def reassign_clients(t: Tables) -> JobResult:
    """Hand every live subscription with an Inactive trainer to the Active trainer of the same
    specialization who has the fewest clients at that moment, by subscription id.
    Without such a trainer it is left with none. A second run finds nothing.

    Subscriptions and free places are numbered in each specialization and joined by
    number, so none waits for the one before it."""
    live = t.subscriptions.filter(F.col("status").isin(*LIVE_SUBSCRIPTION))
    load = live.groupBy("trainer_id").agg(F.count(F.lit(1)).alias("load"))
    leaving = t.trainers.filter("status = 'Inactive'").select("trainer_id", "specialization")
    handed = live.join(leaving, "trainer_id").select("subscription_id", "member_id", F.col("trainer_id").alias("old_trainer_id"), "specialization")
    handed = grouped_positions(handed, "specialization", ["subscription_id"], "turn")
    wanted = handed.groupBy(F.col("specialization").alias("wanted_in")).agg(F.count(F.lit(1)).alias("wanted"))
    active = t.trainers.filter("status = 'Active'").join(load, "trainer_id", "left").select("trainer_id", "specialization", F.coalesce("load", F.lit(0)).alias("load"))
    places = _free_places(active, wanted).select(F.col("specialization").alias("place_in"), F.col("turn").alias("place_turn"), F.col("trainer_id").alias("new_trainer_id"))
    verdicts = materialize(handed.join(places, (F.col("turn") == F.col("place_turn")) & F.col("specialization").eqNullSafe(F.col("place_in")), "left")
                           .select("subscription_id", "member_id", "old_trainer_id", "new_trainer_id"))
    changed = t.subscriptions.join(verdicts.select("subscription_id", "new_trainer_id"), "subscription_id").withColumn("trainer_id", F.col("new_trainer_id"))
    return JobResult(verdicts, t, changed={"subscriptions": changed})
