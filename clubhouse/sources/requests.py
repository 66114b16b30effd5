"""Parsing the front desk's JSON change requests.

Each request body is parsed once into a VARIANT, which keeps the JSON type of
every field: an id is accepted when it is a JSON integer or a string of ASCII
digits, a price when it is a JSON number or a numeric string. The parsed
frame carries every field any request kind uses, typed, plus ``valid`` and
the first ``reason`` a request fails on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubhouse.functions import trim_unicode
from clubhouse.session import materialize

KINDS = ("check_in", "check_out", "register", "renew", "update_member", "set_member_status", "signup",
         "create_plan", "update_plan", "create_trainer", "update_trainer")

ID_FIELDS = ("member_id", "attendance_id", "plan_id", "trainer_id", "duration_months")
TEXT_FIELDS = ("full_name", "phone", "email", "date_of_birth", "gender", "address", "national_id", "role",
               "status", "name", "description", "specialization")

# Fields each kind requires, checked in this order.
REQUIRED = {
    "check_in": ("member_id",),
    "register": ("full_name", "phone", "plan_id"),
    "renew": ("member_id",),
    "update_member": ("member_id",),
    "set_member_status": ("member_id", "status"),
    "signup": ("full_name", "phone", "national_id", "email", "date_of_birth"),
    "create_plan": ("name", "duration_months", "price"),
    "update_plan": ("plan_id",),
    "create_trainer": ("full_name",),
    "update_trainer": ("trainer_id",),
}

_DIGITS = r"^[0-9]+\z"
_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
_NUMERIC_TYPES = ("BIGINT", "DOUBLE", "FLOAT")


def _integer(name: str) -> tuple[Column, Column]:
    """(coerced bigint, ok) for an id-like field; ok is also true when absent or null."""
    typ, txt = F.col(f"{name}__ty"), F.col(f"{name}__t")
    as_int = F.when(typ == "BIGINT", F.col(f"{name}__i"))
    as_str = F.when((typ == "STRING") & txt.rlike(_DIGITS), F.expr(f"try_cast(`{name}__t` AS bigint)"))
    value = F.coalesce(as_int, as_str)
    ok = typ.isNull() | (typ == "VOID") | value.isNotNull()
    return value, ok


def _price() -> tuple[Column, Column]:
    typ, txt = F.col("price__ty"), F.col("price__t")
    numeric = typ.isin(*_NUMERIC_TYPES) | typ.startswith("DECIMAL")
    as_num = F.when(numeric, F.col("price__d"))
    as_str = F.when((typ == "STRING") & txt.rlike(_NUMBER), F.expr("try_cast(trim(`price__t`) AS double)"))
    value = F.coalesce(as_num, as_str)
    ok = typ.isNull() | (typ == "VOID") | value.isNotNull()
    return value, ok


def _missing(name: str) -> Column:
    """True when a field is absent, JSON null, or blank after trimming."""
    txt = F.col(f"{name}__t")
    return txt.isNull() | (trim_unicode(txt) == "")


def parse_requests(requests: DataFrame) -> DataFrame:
    """Every request with its typed fields, ``valid`` and first ``reason``.

    The body is parsed once; each field's JSON type and text are extracted
    once into columns that the checks then refer to."""
    base = requests.select("seq", "kind", "received_at", "body", F.try_parse_json("body").alias("_v"))
    v = F.col("_v")
    extract = [F.schema_of_variant(v).alias("_top")]
    for n in (*ID_FIELDS, "price", *TEXT_FIELDS):
        extract.append(F.try_variant_get(v, f"$.{n}", "string").alias(f"{n}__t"))
    for n in (*ID_FIELDS, "price"):
        extract.append(F.schema_of_variant(F.variant_get(v, f"$.{n}", "variant")).alias(f"{n}__ty"))
    for n in ID_FIELDS:
        extract.append(F.try_variant_get(v, f"$.{n}", "bigint").alias(f"{n}__i"))
    extract.append(F.try_variant_get(v, "$.price", "double").alias("price__d"))
    base = base.select("seq", "kind", "received_at", "body", *extract)

    cols, oks = [], []
    for n in ID_FIELDS:
        value, ok = _integer(n)
        if n == "duration_months":
            ok = ok & (value.isNull() | value.try_cast("int").isNotNull())
            value = value.try_cast("int")
        cols.append(value.alias(n))
        oks.append((n, ok))
    price, price_ok = _price()
    cols.append(price.alias("price"))
    oks.append(("price", price_ok))
    cols += [F.col(f"{n}__t").alias(n) for n in TEXT_FIELDS]

    malformed = F.col("_top").isNull() | ~F.col("_top").startswith("OBJECT")
    reason = F.when(malformed, "malformed").when(~F.col("kind").isin(*KINDS), "unknown_kind")
    for n, ok in oks:
        reason = reason.when(~ok, f"bad_value:{n}")
    kind = F.col("kind")
    reason = reason.when((kind == "check_out") & _missing("attendance_id") & _missing("member_id"), "missing:key")
    for k, fields in REQUIRED.items():
        for f in fields:
            reason = reason.when((kind == k) & _missing(f), f"missing:{f}")
    out = base.select("seq", "kind", "received_at", "body", reason.alias("reason"), *cols)
    keep = ["seq", "kind", "received_at", "body", "valid", "reason", *ID_FIELDS, "price", *TEXT_FIELDS]
    return out.withColumn("valid", F.col("reason").isNull()).select(*keep)


def parsed_once(requests: DataFrame) -> DataFrame:
    """``parse_requests``, stored for jobs that read it many times. A feed may come in one
    file, which one task would parse and every later step would read in one task, so
    the requests are spread over the cluster first."""
    n = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(parse_requests(requests.repartition(n, "seq")))


def parse_change_requests(requests: DataFrame) -> DataFrame:
    """The per-request verdict: seq, kind, valid, reason and coerced member_id."""
    return parse_requests(requests).select("seq", "kind", "valid", "reason", "member_id")
