"""A copy of the tables for analysts, which names nobody and still joins."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubhouse.sources.tables_io import birth_date
from clubhouse.tables import DOMAIN_TABLES, Tables

#: Columns left out of the copy.
PERSONAL = {"trainers": ["full_name"], "accounts": ["national_id"], "progress": ["notes"]}


def token(value: str, secret: str) -> Column:
    """HMAC-SHA256 of a text column as hex; null stays null. Equal texts have equal tokens,
    and without the secret nobody can work out the token of a guess."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256))), 256)


def _without_contacts(rows: DataFrame, secret: str) -> DataFrame:
    columns = [token(c, secret).alias(f"{c}_token") if c in ("phone", "email") else F.col(c) for c in rows.columns]
    return rows.select(*columns)


def anonymous_members(t: Tables, secret: str, k: int = 5) -> DataFrame:
    """Members with tokens for phone and email, decade of birth, gender, year of
    registration and status. The three traits are left out where fewer than ``k``
    members share them."""
    traits = {"birth_decade": (F.floor(F.year(birth_date("date_of_birth")) / 10) * 10).cast("int"), "gender": F.col("gender"),
              "registration_year": F.year("registration_date")}
    members = t.members.select("member_id", token("phone", secret).alias("phone_token"), token("email", secret).alias("email_token"),
                               F.struct(*[c.alias(name) for name, c in traits.items()]).alias("traits"), "membership_status")
    common = members.groupBy(F.col("traits").alias("shared")).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= k).drop("n")
    return (members.join(common, F.col("traits").eqNullSafe(F.col("shared")), "left")
            .select("member_id", "phone_token", "email_token", *[F.col(f"shared.{name}").alias(name) for name in traits], "membership_status"))


def analyst_copy(t: Tables, out_dir: str, secret: str, k: int = 5) -> DataFrame:
    """Write all eight tables under ``out_dir``, a new folder, without names, contact
    details, addresses, national ids and notes, and return the members as written.
    Use one ``secret`` for copies whose tokens should agree, and keep it from the
    analysts."""
    for name in DOMAIN_TABLES:
        rows = anonymous_members(t, secret, k) if name == "members" else _without_contacts(t.get(name).drop(*PERSONAL.get(name, [])), secret)
        rows.write.mode("errorifexists").parquet(f"{out_dir}/{name}")
    return t.spark.read.parquet(f"{out_dir}/members")
