"""Properties that must hold on any input, checked on the small and medium tables."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kassa import jobs
from kassa.operators.ids import dense_ids
from kassa.plans import ledger as L
from kassa.plans import ledger_store as S
from kassa.plans import reports
from kassa.plans.periods import with_period


@pytest.mark.parametrize("parts, bounded", [(1, False), (3, True), (8, False), (8, True), (13, True)])
def test_dense_ids_equal_a_global_row_number(spark, sf_small, parts, bounded):
    rows = jobs.Inputs(spark, sf_small).ledger_rows().repartition(parts)
    range_by = L.id_range_keys() if bounded else None
    numbered = dense_ids(rows, L.ID_ORDER, L.ID_TIE_BREAK, "id", num_partitions=parts, range_by=range_by)
    order = [F.col(c).asc_nulls_last() for c in L.ID_ORDER + L.ID_TIE_BREAK]
    numbered_globally = rows.withColumn("expected", F.row_number().over(Window.orderBy(*order)))
    joined = numbered.join(numbered_globally.select("file_name", "line_no", "expected"), ["file_name", "line_no"])
    n = rows.count()
    assert joined.where(F.col("id") != F.col("expected")).count() == 0
    stats = numbered.agg(F.min("id"), F.max("id"), F.countDistinct("id"), F.count(F.lit(1))).first()
    assert tuple(stats) == (1, n, n, n)


def test_group_totals_add_up(spark, sf_small):
    ledger = jobs.Inputs(spark, sf_small).ledger()
    spent = ledger.where(F.col("transaction_type") == "expense").agg(F.abs(F.sum("amount"))).first()[0]
    by_group = reports.spend_by_group(with_period(ledger, "year"), []).agg(F.sum("total")).first()[0]
    assert by_group == spent
    shares = jobs.spend_share(spark, sf_small).groupBy("month").agg(F.sum("relative_amount").alias("s")).collect()
    assert all(r.s == pytest.approx(100) for r in shares)
    allocation = jobs.budget_allocation(spark, sf_small).groupBy("month").agg(F.sum("relative").alias("s")).collect()
    assert all(r.s is None or r.s == pytest.approx(1) for r in allocation)


def test_keyed_report_equals_per_key_run(spark, sf_small):
    keyed = jobs.spend_share_by_account_month(spark, sf_small)
    account = keyed.select("account_id").orderBy("account_id").first().account_id
    ledger = with_period(jobs.Inputs(spark, sf_small).ledger(), "year_month")
    alone = reports.spend_share(ledger.where(F.col("account_id") == account), ["year_month"])
    left = sorted(tuple(r) for r in keyed.where(F.col("account_id") == account).drop("account_id").collect())
    right = sorted(tuple(r) for r in alone.collect())
    assert left == right


def test_month_names_merge_years(spark, sf_small):
    by_year_month = jobs.spend_share_by_year_month(spark, sf_small).where(F.col("year_month").endswith("-01"))
    merged = by_year_month.groupBy("parent_category").agg(F.sum("total").alias("t"))
    january = {r.parent_category: r.total for r in jobs.spend_by_group(spark, sf_small).where("month = 'January'").collect()}
    assert {r.parent_category: r.t for r in merged.collect()} == january


def test_loading_twice_equals_loading_once(spark, sf_small):
    first = sorted(tuple(r) for r in jobs.load_categorised_export(spark, sf_small).collect())
    second = sorted(tuple(r) for r in jobs.load_categorised_export(spark, sf_small).collect())
    assert first == second
    keys = [(r[0], r[1]) for r in first]
    assert len(keys) == len(set(keys))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["spend_share", "monthly_budget", "budget_allocation", "category_drilldown", "typed_staging", "categorize"],
)
def test_no_python_in_plans(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_filters_and_columns_reach_the_scan(spark, sf_small):
    plan = jobs.Inputs(spark, sf_small).ledger()._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(account_type), EqualTo(account_type,Personal Account)]" in plan
    assert "iban" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_rows_never_pass_through_a_single_partition(spark, sf_small):
    rows = jobs.Inputs(spark, sf_small).ledger_rows()
    assert "SinglePartition" not in _plan(rows)
    ranged = rows.repartitionByRange(8, *[F.col(c).asc_nulls_last() for c in L.ID_ORDER + L.ID_TIE_BREAK])
    assert "rangepartitioning" in _plan(ranged).lower()


def test_range_partitions_grow_with_the_input(spark, sf_medium):
    from kassa.operators.ids import range_partitions

    rows = jobs.Inputs(spark, sf_medium).ledger_rows()
    cores = spark.sparkContext.defaultParallelism
    assert range_partitions(rows) >= cores
    assert range_partitions(rows, target_bytes=4096) > cores


def test_stored_ledger_reads_only_the_chosen_month(spark, sf_small, scratch_dir):
    import os

    root = os.path.join(scratch_dir, "stored-ledger")
    S.write_ledger(jobs.Inputs(spark, sf_small).ledger_rows(), root)
    january = S.read_ledger(spark, root, month=1)
    filters = _plan(january).split("PartitionFilters:")[1].split("]")[0]
    assert "-01" in filters and "-02" not in filters
    expected = sorted(tuple(r) for r in jobs.month_transactions(spark, sf_small).collect())
    assert sorted(tuple(r) for r in january.collect()) == expected


def test_reports_use_a_stored_build_only_for_its_own_inputs(spark, sf_small, scratch_dir):
    import os

    from fixtures import GOLDEN, export_rows, write_tables

    other = write_tables(spark, os.path.join(scratch_dir, "other-inputs"), export_rows(GOLDEN))
    jobs.build_ledger(spark, sf_small)
    assert jobs.Inputs(spark, sf_small).stored() is not None
    assert jobs.Inputs(spark, other).stored() is None
    january = jobs.month_transactions(spark, sf_small)
    assert "-01" in _plan(january).split("PartitionFilters:")[1].split("]")[0]
    from_store = sorted(tuple(r) for r in jobs.spend_share(spark, sf_small).collect())
    recomputed = sorted(
        tuple(r)
        for r in reports.spend_share(
            with_period(L.ledger_columns(jobs.Inputs(spark, sf_small).ledger_rows()), "month"), ["month"]
        ).collect()
    )
    assert from_store == recomputed


def test_range_partitions_do_not_multiply_with_joins(spark, sf_small):
    from kassa.operators.ids import range_partitions

    lines = jobs.Inputs(spark, sf_small).tables.bank_export
    joined = lines.join(lines.select("file_name").distinct().hint("merge"), "file_name")
    twice = joined.join(lines.select("line_no").distinct().hint("merge"), "line_no")
    assert range_partitions(twice, target_bytes=4096) <= 4 * range_partitions(lines, target_bytes=4096)


@pytest.mark.parametrize("job", [
    jobs.rule_description_pattern, jobs.rule_fallback, jobs.rule_category_alias, jobs.rule_counterparty_exact,
    jobs.rule_counterparty_pattern, jobs.account_filter, jobs.typed_staging, jobs.transaction_type, jobs.budget_group, jobs.two_bank_ledger,
])
def test_lines_are_dealt_before_copies_are_dropped(spark, sf_small, job):
    """Else a task holds all lines of the file it reads in memory."""
    plan = _plan(job(spark, sf_small))
    assert "hashpartitioning(file_name" in plan and "REPARTITION_BY_NUM" in plan


def test_small_parts_are_not_merged(spark):
    """Their number follows the tables' size; merged by compressed size, they would grow with the tables."""
    from kassa.operators.ids import range_partitions
    from kassa.operators.layout import unique_rows

    lines = spark.range(100).selectExpr("'a.csv' AS file_name", "CAST(id AS int) AS line_no")
    assert unique_rows(lines.union(lines)).rdd.getNumPartitions() == range_partitions(lines)


def test_only_wanted_rows_are_returned_under_their_ids(spark, sf_small):
    rows = jobs.Inputs(spark, sf_small).ledger_rows()
    every = L.number_ledger(rows)
    some = L.number_ledger(rows, F.col("category") == "rent")
    assert sorted(map(tuple, some.collect())) == sorted(map(tuple, every.where("category = 'rent'").collect()))
    assert sorted(r.id for r in L.ledger_ids(rows).collect()) == list(range(1, every.count() + 1))
