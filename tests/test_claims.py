"""The round-based claims resolver against a plain sequential scan."""

import random

from pyspark.sql import Row
from pyspark.sql import functions as F

from clubhouse.operators.claims import first_claims


def sequential(rows, keys, static):
    """Scan in seq order; refuse the first key held by the starting table for
    another owner or by an earlier accepted request of another owner."""
    held = {k: {} for k in keys}  # key -> value -> set of owners
    out = {}
    for r in sorted(rows, key=lambda r: r["seq"]):
        why = None
        for k in keys:
            v = r[k]
            if v is None:
                continue
            if (k, v, r["owner"]) in static or any(o != r["owner"] for o in held[k].get(v, ())):
                why = k
                break
        out[r["seq"]] = why
        if why is None:
            for k in keys:
                if r[k] is not None:
                    held[k].setdefault(r[k], set()).add(r["owner"])
    return out


def test_claims_match_sequential_scan(spark):
    rng = random.Random(7)
    for trial in range(4):
        rows = []
        for seq in range(60):
            rows.append({"seq": seq, "owner": rng.randint(0, 12),
                         "phone": rng.choice([None, "p1", "p2", "p3", "p4"]),
                         "email": rng.choice([None, "e1", "e2", "e3"])})
        static_pairs = {("phone", "p4", o) for o in range(0, 12, 3)}
        df = spark.createDataFrame([Row(**r) for r in rows])
        held_p4 = (F.col("phone") == "p4") & (F.col("owner") % 3 == 0) & (F.col("owner") < 12)
        got = first_claims(df, ["phone", "email"], "owner", static_conflict={"phone": held_p4})
        got = {r.seq: r.claim_key for r in got.collect()}
        assert got == sequential(rows, ["phone", "email"], static_pairs), trial


def test_claims_with_every_request_its_own_owner(spark):
    rows = [{"seq": i, "phone": p, "email": e} for i, (p, e) in
            enumerate([("a", "x"), ("a", "y"), ("b", "y"), ("b", "z"), ("c", "x")])]
    df = spark.createDataFrame([Row(**r) for r in rows])
    got = {r.seq: r.claim_key for r in first_claims(df, ["phone", "email"], "seq").collect()}
    # 0 takes a/x; 1 loses phone a; 2 takes b/y (1 was refused); 3 loses phone b; 4 loses email x
    assert got == {0: None, 1: "phone", 2: None, 3: "phone", 4: "email"}
