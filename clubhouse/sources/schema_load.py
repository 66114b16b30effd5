"""Loading the raw tables as a database with the schema's rules would accept them.

Parents load before their children, so a refused row takes with it every row
that depends on it. Few rows are refused; they are found and written first, and
the loaded table is the raw one without them, so the large tables are never
shuffled for the sake of a few bad rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubhouse.operators.claims import first_claims
from clubhouse.operators.quality import REFERENCES, UNIQUE_COLUMNS, broken_rules
from clubhouse.tables import DOMAIN_TABLES, KEYS, SCHEMAS, Tables

CONTACTS = ("phone", "email")


def _blank_contacts_as_null(rows: DataFrame) -> DataFrame:
    return rows.withColumns({c: F.when(F.col(c).rlike(r"(?U)\S"), F.col(c)) for c in CONTACTS if c in rows.columns})


def _taken(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Keys of the rows that repeat a unique value of a row loaded before them. Only rows
    that share a value with another one have to be put in order."""
    shared = rows
    for column in columns:
        repeated = rows.groupBy(column).agg((F.count(F.lit(1)) > 1).alias(f"_many_{column}")).filter(f"{column} is not null and _many_{column}")
        shared = shared.join(repeated, column, "left")
    contested = shared.filter(F.coalesce(*[F.col(f"_many_{c}") for c in columns])).select(key, *columns)
    return first_claims(contested, columns, owner=key, order=key).filter(~F.col("claim_ok")).select(key, F.lit(True).alias("_taken"))


def _refused(rows: DataFrame, table: str, loaded: dict[str, DataFrame]) -> DataFrame:
    """The rows that the schema refuses, in full, with the first reason that applies."""
    key = KEYS[table]
    broken = reduce(lambda a, b: a | b, [rule for _, rule in broken_rules(table)])
    judged = rows.withColumn("_broken", broken)
    duplicate = orphan = F.lit(False)
    if columns := [c for c in UNIQUE_COLUMNS[table] if c != key]:
        judged = judged.join(_taken(judged.filter(~F.col("_broken")), key, columns), key, "left")
        duplicate = F.col("_taken")
    for child, reference, parent in REFERENCES:
        if child == table:  # references are reduced to distinct values before they meet the parents
            known = loaded[parent].select(F.col(KEYS[parent]).alias(reference))
            missing = rows.select(reference).filter(F.col(reference).isNotNull()).distinct().join(known, reference, "left_anti")
            judged = judged.join(missing.withColumn(f"_no_{reference}", F.lit(True)), reference, "left")
            orphan = orphan | F.col(f"_no_{reference}").isNotNull()
    reason = F.when(F.col("_broken"), "constraint").when(duplicate, "duplicate").when(orphan, "orphan")
    return judged.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(*rows.columns, "reason")


def enforce_schema(t: Tables, out_dir: str) -> DataFrame:
    """Load the eight tables into the new folder ``out_dir``, each as if row by row in
    the order of its key, and set refused rows aside in ``out_dir/refused``.

    Blank phones and emails become null first. A row is refused because it breaks a
    required-field, allowed-value or range rule ('constraint'), repeats a unique
    value of a row already loaded ('duplicate'), or refers to a row that was not
    loaded ('orphan'). The values of a refused row stay free for later rows. Keys must
    be unique and filled. Returns one row for each refused row: its table, key
    and reason."""
    loaded: dict[str, DataFrame] = {}
    refused = []
    for table in DOMAIN_TABLES:
        rows, key = _blank_contacts_as_null(t.get(table)), KEYS[table]
        aside = f"{out_dir}/refused/{table}"
        _refused(rows, table, loaded).write.mode("errorifexists").parquet(aside)
        out = t.spark.read.schema(f"{SCHEMAS[table]}, reason string").parquet(aside)
        rows.join(out.select(key), key, "left_anti").write.mode("errorifexists").parquet(f"{out_dir}/{table}")
        loaded[table] = t.spark.read.schema(SCHEMAS[table]).parquet(f"{out_dir}/{table}")
        refused.append(out.select(F.lit(table).alias("table_name"), F.col(key).alias("row_key"), "reason"))
    return reduce(DataFrame.unionByName, refused)
