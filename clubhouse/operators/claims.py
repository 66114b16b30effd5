"""Deciding requests that claim unique values in arrival order.

Creates and updates must refuse a phone, email or name already held in the
starting table or claimed by an *earlier accepted* request of another owner.
Whether an earlier request was accepted depends in turn on its own keys, so
the answer is a sequential scan in general. ``first_claims`` reaches the
same answer in rounds without ordering the whole batch on one machine:

* a request is accepted once no earlier request of another owner that is
  accepted or still undecided shares any of its keys;
* it is rejected with key k once every key before k is clear and key k is
  held by an earlier accepted request of another owner (or by the starting
  table).

The earliest undecided request is always decided, so rounds end; in
practice one or two suffice. Per key, only the two best claims (smallest
sequence number overall, and smallest of any other owner) are aggregated,
map-side, so a value claimed by many requests never builds pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubhouse.session import materialize

UNDECIDED, ACCEPTED, REJECTED = 0, 1, 2


def _earliest_other(rows: DataFrame, key: str, owner: str, order: str, alive: Column, tag: str) -> DataFrame:
    """Per key value: the smallest order among rows satisfying ``alive``, and the
    smallest among rows of any other owner than that first one."""
    live = rows.filter(alive & F.col(key).isNotNull()).select(key, *dict.fromkeys([owner, order]))
    best = live.groupBy(key).agg(F.min(F.struct(F.col(order).alias("s"), F.col(owner).alias("o"))).alias("b"))
    best = best.select(key, F.col("b.s").alias(f"{tag}_s1"), F.col("b.o").alias(f"{tag}_o1"))
    second = (live.join(best, key).filter(~F.col(owner).eqNullSafe(F.col(f"{tag}_o1")))
              .groupBy(key).agg(F.min(order).alias(f"{tag}_s2")))
    return best.join(second, key, "left")


def first_claims(cands: DataFrame, keys: list[str], owner: str, order: str = "seq",
                 static_conflict: dict[str, Column] | None = None) -> DataFrame:
    """Add ``claim_ok`` (bool) and ``claim_key`` (the first key that conflicts,
    for refused rows) to ``cands``.

    ``owner`` names the column whose equal values never conflict with one
    another (the same member updating twice); use the order column itself
    when every request is its own owner. ``static_conflict`` maps a key to a
    column that is true when the starting table already holds the value for
    another owner."""
    static_conflict = static_conflict or {}
    rows = cands.withColumn("_st", F.lit(UNDECIDED)).withColumn("_why", F.lit(None).cast("string"))
    for k, c in static_conflict.items():
        rows = rows.withColumn(f"_static_{k}", F.coalesce(c, F.lit(False)))
    rows = materialize(rows)
    und = F.col("_st") == UNDECIDED
    while rows.filter(und).limit(1).count():
        cur = rows
        for k in keys:
            a = _earliest_other(rows, k, owner, order, F.col("_st") != REJECTED, f"a_{k}")
            c = _earliest_other(rows, k, owner, order, F.col("_st") == ACCEPTED, f"c_{k}")
            cur = cur.join(a, k, "left").join(c, k, "left")
        clear_all = F.lit(True)
        decision = F.when(~und, F.col("_st"))
        why = F.when(~und, F.col("_why"))
        for k in keys:
            def other(tag):
                return F.when(F.col(f"{tag}_o1").eqNullSafe(F.col(owner)), F.col(f"{tag}_s2")).otherwise(F.col(f"{tag}_s1"))
            earlier_any = F.coalesce(other(f"a_{k}") < F.col(order), F.lit(False))
            earlier_acc = F.coalesce(other(f"c_{k}") < F.col(order), F.lit(False))
            if k in static_conflict:
                earlier_acc = earlier_acc | F.col(f"_static_{k}")
                earlier_any = earlier_any | F.col(f"_static_{k}")
            hit = clear_all & earlier_acc
            decision = decision.when(hit, F.lit(REJECTED))
            why = why.when(hit, F.lit(k))
            clear_all = clear_all & ~earlier_any
        decision = decision.when(clear_all, F.lit(ACCEPTED)).otherwise(F.lit(UNDECIDED))
        why = why.when(clear_all, F.lit(None).cast("string"))
        rows = materialize(cur.select(*[F.col(c) for c in rows.columns if c not in ("_st", "_why")],
                          decision.alias("_st"), why.alias("_why")))
    drop = [c for c in rows.columns if c.startswith("_static_")]
    return (rows.withColumn("claim_ok", F.col("_st") == ACCEPTED).withColumnRenamed("_why", "claim_key")
            .drop("_st", *drop))
