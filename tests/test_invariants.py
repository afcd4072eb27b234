"""Laws that hold on any input: counts add up, keys are unique, partitioning does not matter."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerflow import ledger
from ledgerflow.plans import diagnostics, refining
from tests.conftest import rows_of


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_count_laws(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    metrics = refining.quality_rule_metrics(spark, folder).collect()
    survivors = refining.dedup_business_key(spark, folder).count()
    drop_failed = 0
    for m in metrics:
        assert m.passed + m.failed == m.input_rows == survivors
        drop_failed += m.failed if m.action == "drop" else 0
    assert metrics[0].dropped_rows <= drop_failed
    kept = refining.quality_drop_gate(spark, folder).count()
    assert kept + metrics[0].dropped_rows == survivors

    rec = diagnostics.bronze_silver_reconciliation(spark, folder).collect()
    assert all(r.survivors == r.dropped + r.silver_rows and r.survivors <= r.bronze_rows for r in rec)
    assert sum(r.survivors for r in rec) == survivors
    assert sum(r.bronze_rows for r in rec) == spark.read.parquet(f"{folder}/ledger_rows.parquet").count()


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_silver_keys_unique(spark, data_dir, scale):
    silver = refining.silver_refine(spark, f"{data_dir}/{scale}")
    assert silver.count() == silver.select(*ledger.BUSINESS_KEY).distinct().count()
    gold = refining.ledger_indicators(spark, f"{data_dir}/{scale}")
    assert gold.count() == gold.select(*ledger.GOLD_KEY).distinct().count()


def test_partitioning_does_not_matter(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(
                (
                    rows_of(refining.dedup_business_key(spark, folder)),
                    rows_of(refining.ledger_indicators(spark, folder)),
                    rows_of(diagnostics.conflicting_restatements(spark, folder)),
                )
            )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_drop_rules_never_null(spark, data_dir):
    flags = refining.quality_rule_flags(spark, f"{data_dir}/odd")
    nulls = flags.select(*[F.count_if(F.col(r.name).isNull()).alias(r.name) for r in ledger.rules()]).first()
    assert all(v == 0 for v in nulls)


def test_change_feed_after_a_time(spark, data_dir):
    """Rows admitted after `since` are exactly the silver rows whose first arrival is later."""
    import datetime as dt

    folder = f"{data_dir}/sf0.001"
    since = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    feed = rows_of(refining.silver_change_feed(spark, folder, since=since))
    silver = refining.silver_refine(spark, folder)
    expected = rows_of(silver.where(F.col("_ingested_at") > F.lit(since)))
    assert feed == expected
    assert 0 < len(feed) < silver.count()
