"""Data-quality checks on the raw task tables and the roster.

Each check is one or two aggregates per table. Checks that need to know
whether rows repeat group by every column once (``groupBy(*columns).count()``)
and aggregate that, instead of comparing rows pairwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opskpi.functions import collapse_spaces, local_date, norm_key, to_micros

MAX_DELAY_MICROS = 7 * 24 * 3_600_000_000
# Normalised stages that mean "finished" in each task table.
FINISHED_STAGES = {
    "fulfillment_tasks": ["done"],
    "installation_tasks": ["installed"],
    "qa_tasks": ["approved"],
    "deal_tasks": ["done"],
    "churned_tasks": ["churned", "closed"],
}


def _unpivot(wide: DataFrame, rows: list[tuple[str, list[Column]]], names: list[str]) -> DataFrame:
    """Turn one wide summary row into labelled rows."""
    structs = [F.struct(F.lit(label).alias(names[0]), *[c.alias(n) for c, n in zip(cols, names[1:])]) for label, cols in rows]
    return wide.select(F.inline(F.array(*structs)))


def _one_zero(field: T.StructField) -> Column:
    """The column, with -0.0 as 0.0."""
    col = F.col(f"`{field.name}`")
    return F.when(col == 0, F.lit(0.0)).otherwise(col) if isinstance(field.dataType, (T.DoubleType, T.FloatType)) else col


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """Per-column nulls, distinct values and, for text, empty, blank and
    padded values and lengths in code points.

    Every row is unfolded into narrow ``(column, value)`` pairs and counted
    once per distinct pair; all measures derive from those counts. This is a
    single aggregate with map-side combining, instead of one distinct
    aggregate per column (which Spark would plan as an ``Expand`` copying
    every row once per column with all columns attached).

    A column of an empty table has a row of zeros; 0.0 and -0.0 are one value."""
    fields = df.schema.fields
    pairs = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i).alias("i"),
                    _one_zero(f).cast("string").alias("v"),
                )
                for i, f in enumerate(fields)
            ]
        )
    ).alias("p")
    counted = df.select(pairs).select("p.i", "p.v").groupBy("i", "v").agg(F.count(F.lit(1)).alias("n"))
    every = df.sparkSession.range(len(fields)).select(F.col("id").cast("int").alias("i"), F.lit(None).cast("string").alias("v"), F.lit(0).alias("n"))
    counted = counted.unionByName(every)
    v, n = F.col("v"), F.col("n")
    t = F.trim(v)
    per_col = counted.groupBy("i").agg(
        F.sum(n).alias("rows"),
        F.sum(F.when(v.isNull(), n).otherwise(0)).alias("nulls"),
        F.count(v).alias("distinct_values"),
        F.sum(F.when(v == "", n).otherwise(0)).alias("empty"),
        F.sum(F.when((v != "") & (t == ""), n).otherwise(0)).alias("blank"),
        F.sum(F.when((t != "") & (t != v), n).otherwise(0)).alias("padded"),
        F.min(F.char_length(v)).alias("min_length"),
        F.max(F.char_length(v)).alias("max_length"),
    )
    names = F.array(*[F.lit(f.name) for f in fields])
    text = F.array(*[F.lit(isinstance(f.dataType, T.StringType)) for f in fields])
    is_text = F.element_at(text, F.col("i") + 1)

    def text_only(c: str, typ: str) -> Column:
        return F.when(is_text, F.col(c).cast(typ)).alias(c)

    return per_col.select(
        F.lit(table).alias("table_name"),
        F.element_at(names, F.col("i") + 1).alias("column_name"),
        F.col("rows").cast("long").alias("rows"),
        F.col("nulls").cast("long").alias("nulls"),
        F.col("distinct_values").cast("long").alias("distinct_values"),
        text_only("empty", "long"),
        text_only("blank", "long"),
        text_only("padded", "long"),
        text_only("min_length", "int"),
        text_only("max_length", "int"),
    )


def _repeat_groups(df: DataFrame) -> DataFrame:
    """One row per set of exact repeats, with its size ``_n``."""
    return df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))


def exact_duplicate_rows(df: DataFrame, table: str) -> DataFrame:
    key = F.col(f"`{df.columns[0]}`")
    groups = _repeat_groups(df)
    return groups.agg(
        F.sum("_n").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct(key).alias("keys"),
        F.count_distinct(F.when(F.col("_n") > 1, key)).alias("keys_with_repeats"),
    ).select(
        F.lit(table).alias("table_name"),
        F.coalesce("rows", F.lit(0)).alias("rows"),
        "distinct_rows",
        (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).alias("repeated_rows"),
        "keys",
        "keys_with_repeats",
    )


def snapshot_conflicts(df: DataFrame, table: str) -> DataFrame:
    """Snapshots (gid, modified_at) stored in two or more versions that
    differ in something other than ``synced_at``."""
    content = [c for c in df.columns if c != "synced_at"]
    versions = df.groupBy(*content).agg(
        F.count(F.lit(1)).alias("_n"), F.min("synced_at").alias("_first"), F.max("synced_at").alias("_last")
    )
    snaps = versions.groupBy("gid", "modified_at").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("_n").cast("long").alias("rows"),
        F.min("_first").alias("first_synced"),
        F.max("_last").alias("last_synced"),
    )
    return snaps.where(F.col("versions") >= 2).select(F.lit(table).alias("source_table"), "*")


def delay_micros() -> Column:
    return to_micros("synced_at") - to_micros("modified_at")


def is_late(max_delay_micros: int = MAX_DELAY_MICROS) -> Column:
    return delay_micros() > F.lit(max_delay_micros)


def late_rows(df: DataFrame, table: str, max_delay_micros: int = MAX_DELAY_MICROS) -> DataFrame:
    """Rows loaded more than ``max_delay`` after the change they record."""
    return df.where(is_late(max_delay_micros)).select(
        F.lit(table).alias("source_table"),
        "gid",
        "section_name",
        "modified_at",
        "synced_at",
        (delay_micros() / F.lit(3_600_000_000.0)).alias("delay_hours"),
    )


def stage_vocabulary(df: DataFrame, table: str, recognized: Column) -> DataFrame:
    """Every raw stage value with its rows, tasks and normal form; whether
    the scorecard rules recognise it as stored is given by ``recognized``."""
    return df.groupBy("section_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("gid").alias("tasks"),
        F.first(norm_key("section_name")).alias("normalized"),
        F.first(F.coalesce(recognized, F.lit(False))).alias("recognized"),
    ).select(F.lit(table).alias("source_table"), "*")


def normalized_name(name: str = "assigne_name") -> Column:
    return F.lower(collapse_spaces(name))


def assignee_name_variants(rows: DataFrame) -> DataFrame:
    """Raw assignee spellings sharing a normal form (trimmed, inner spaces
    collapsed, lower-cased) with at least one other spelling.

    ``rows`` holds ``gid, assigne_name`` of all task tables."""
    per = (
        rows.select("gid", F.col("assigne_name").alias("raw_value"), normalized_name().alias("normalized"))
        .where(F.col("normalized").isNotNull() & (F.col("normalized") != ""))
        .groupBy("normalized", "raw_value")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("gid").alias("tasks"))
    )
    spellings = per.groupBy("normalized").agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") >= 2).select("normalized")
    return per.join(spellings, "normalized", "left_semi")


def _finished(table: str) -> Column:
    return norm_key("section_name").isin(FINISHED_STAGES[table])


def _kind_counts(df: DataFrame, table: str, kinds: list[tuple[str, Column]]) -> DataFrame:
    aggs = []
    for i, (_, cond) in enumerate(kinds):
        aggs += [F.count_if(cond).alias(f"r{i}"), F.count_distinct(F.when(cond, F.col("gid"))).alias(f"t{i}")]
    wide = df.agg(*aggs)
    rows = [(k, [F.col(f"r{i}"), F.col(f"t{i}")]) for i, (k, _) in enumerate(kinds)]
    return _unpivot(wide, rows, ["kind", "rows", "tasks"]).select(F.lit(table).alias("source_table"), "*")


def completed_flag_mismatch(df: DataFrame, table: str) -> DataFrame:
    done = F.coalesce(_finished(table), F.lit(False))
    flag = F.col("completed")
    return _kind_counts(
        df,
        table,
        [
            ("flag_null", flag.isNull()),
            ("finished_flag_false", done & (flag == F.lit(False))),
            ("open_flag_true", ~done & (flag == F.lit(True))),
        ],
    )


def timestamp_anomalies(df: DataFrame, table: str, as_of_col: Column) -> DataFrame:
    created, completed, modified, synced = (F.col(c) for c in ("created_at", "completed_at", "modified_at", "synced_at"))
    after = F.lit(False)
    for c in (created, completed, modified, synced):
        after = after | F.coalesce(c > as_of_col, F.lit(False))
    return _kind_counts(
        df,
        table,
        [
            ("created_null", created.isNull()),
            ("completed_before_created", completed < created),
            ("modified_before_created", modified < created),
            ("synced_before_modified", synced < modified),
            ("after_as_of", after),
            ("finished_without_time", F.coalesce(_finished(table), F.lit(False)) & completed.isNull()),
        ],
    )


def roster_anomalies(roster: DataFrame) -> DataFrame:
    name, dept, status = F.col("name"), F.col("department"), F.col("status")
    t = F.trim(name)
    groups = _repeat_groups(roster)
    # Per-row tests are counted over repeat groups weighted by their size.
    n = F.col("_n")

    def rows_where(cond: Column) -> Column:
        return F.sum(F.when(cond, n).otherwise(0))

    wide = groups.agg(
        F.sum(n - 1).alias("repeated_row"),
        rows_where(t != name).alias("name_padded"),
        rows_where((F.lower(F.trim(dept)) == "operations") & (dept != "Operations")).alias("department_variant"),
        rows_where((F.lower(F.trim(status)) == "activo") & (status != "Activo")).alias("status_variant"),
        rows_where(F.col("role").isNull()).alias("role_null"),
        rows_where(status.isNull()).alias("status_null"),
        rows_where(F.col("end_date") < F.col("start_date")).alias("end_before_start"),
        rows_where((status == "Activo") & F.col("end_date").isNotNull()).alias("active_with_end"),
        rows_where(status.isNotNull() & (status != "Activo") & F.col("end_date").isNull()).alias("exit_without_end"),
    )
    kinds = [
        "repeated_row", "name_padded", "department_variant", "status_variant", "role_null",
        "status_null", "end_before_start", "active_with_end", "exit_without_end",
    ]
    return _unpivot(wide, [(k, [F.coalesce(F.col(k), F.lit(0)).cast("long")]) for k in kinds], ["kind", "rows"])


def load_volume_by_day(df: DataFrame, table: str) -> DataFrame:
    """Rows, batches, tasks, late rows and exact repeats per local sync day."""
    groups = _repeat_groups(df).withColumn("_day", local_date("synced_at")).withColumn("_late", is_late())
    return groups.groupBy(F.col("_day").alias("day")).agg(
        F.sum("_n").cast("long").alias("rows"),
        F.count_distinct("synced_at").alias("batches"),
        F.count_distinct("gid").alias("tasks"),
        F.sum(F.when(F.col("_late"), F.col("_n")).otherwise(0)).cast("long").alias("late_rows"),
        (F.sum("_n") - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
    ).select(F.lit(table).alias("source_table"), "*")
