"""Profiles of empty tables and of zeros with either sign."""

from opskpi.operators.quality import column_profile
from tests.rows import empty, table


def test_empty_table_has_a_row_for_every_column(spark):
    rows = empty(spark, "churned_tasks")
    got = column_profile(rows, "churned_tasks").collect()
    assert sorted(r.column_name for r in got) == sorted(rows.columns)
    assert all((r.rows, r.nulls, r.distinct_values, r.max_length) == (0, 0, 0, None) for r in got)
    assert all(r.empty == (0 if t == "string" else None) for r in got for c, t in rows.dtypes if c == r.column_name)


def test_zeros_of_either_sign_are_one_value(spark):
    rows = table(spark, "churned_tasks", [{"monthly_fee": x} for x in (0.0, -0.0, 1.5, None)])
    (fee,) = column_profile(rows, "churned_tasks").where("column_name = 'monthly_fee'").collect()
    assert (fee.rows, fee.nulls, fee.distinct_values) == (4, 1, 2)
