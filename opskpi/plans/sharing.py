"""Task history and staff sheet for readers outside the company.

Names of people and clients become codes: the keyed hash (HMAC-SHA-256) of the
name under the caller's secret. Equal names have equal codes in every table and
run with that secret. Without it, nobody can turn a code into a name or work out
the code of a guessed name.

The codes are computed in a function of the library rather than in SQL. A key
inside an SQL expression would show up in query plans and event logs.
"""

from __future__ import annotations

import hashlib
import hmac
import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opskpi.operators.quality import normalized_name
from opskpi.plans.analytics import union_all
from opskpi.plans.clients import title_parts

#: Columns that leave the company as they are.
OPEN_COLUMNS = ["section_name", "completed", "created_at", "completed_at", "modified_at", "synced_at"]
#: Shortest secret that can't be guessed, in bytes.
LEAST_SECRET = 16


def coder(secret: bytes, purpose: str):
    """A column function from names to codes; NULL and empty names have none.
    Codes for different purposes (people, clients) have nothing in common."""
    if len(secret) < LEAST_SECRET:
        raise ValueError(f"the secret needs at least {LEAST_SECRET} bytes")
    key = hmac.digest(secret, purpose.encode(), "sha256")

    @F.pandas_udf("string")
    def code(names: pd.Series) -> pd.Series:
        made = {n: hmac.new(key, n.encode("utf-8", "surrogatepass"), hashlib.sha256).hexdigest() for n in names.unique() if n}
        return names.map(made).astype(object).where(names.isin(made.keys()), None)

    return code


def pseudonymous_tasks(tables: dict[str, DataFrame], secret: bytes) -> DataFrame:
    """Every row of the task tables with codes in place of names, and without
    notes, reasons and all other columns."""
    people, clients = coder(secret, "person"), coder(secret, "client")
    frames = []
    for table, rows in tables.items():
        kind, client = title_parts(F.col("task_name"))
        names = [kind.alias("kind"), client.alias("client"), normalized_name().alias("person")]
        frames.append(rows.select(F.lit(table).alias("source_table"), "gid", *names, *OPEN_COLUMNS))
    return union_all(frames).select(
        "source_table", "gid", "kind", clients("client").alias("client_code"), people("person").alias("person_code"), *OPEN_COLUMNS
    )


def pseudonymous_roster(roster: DataFrame, secret: bytes) -> DataFrame:
    """The staff sheet with the same codes in place of names."""
    code = coder(secret, "person")(normalized_name("name")).alias("person_code")
    return roster.select(code, *[c for c in roster.columns if c != "name"])


def export(spark: SparkSession, tables: dict[str, DataFrame], roster: DataFrame, secret: bytes, out_dir: str) -> DataFrame:
    """Write ``tasks`` and ``staff_roster`` below ``out_dir``; returns the tasks."""
    pseudonymous_roster(roster, secret).write.parquet(os.path.join(out_dir, "staff_roster"))
    path = os.path.join(out_dir, "tasks")
    pseudonymous_tasks(tables, secret).write.parquet(path)
    return spark.read.parquet(path)
