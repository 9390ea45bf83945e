"""Enrichment and report rules on small hand-made rows, including odd ones."""

import datetime as dt
from lakeinsight.operators.transactions import enrich_transactions, quality_counts
from lakeinsight.sources.tables import RAW_TRANSACTION_SCHEMA

T0 = dt.datetime(2025, 6, 1, 12, 0)


def _raw(spark, rows):
    full = []
    for r in rows:
        base = dict(transaction_id="TXN_1", customer_id="CUST_000001", product="Widget", category="Tools",
                    price=10.0, quantity=1, discount=0.0, city="Springfield", state="AA",
                    timestamp="2025-06-01T10:00:00.000000", customer_satisfaction=4.0, payment_method="Card",
                    is_premium=False, age_group="18-24", channel="Web", ingested_at=T0)
        base.update(r)
        full.append(tuple(base[f.name] for f in RAW_TRANSACTION_SCHEMA.fields))
    return spark.createDataFrame(full, RAW_TRANSACTION_SCHEMA)


def test_dates_margin_and_repeats(spark):
    raw = _raw(spark, [
        {"transaction_id": "a", "timestamp": "2025-02-30T10:00:00"},
        {"transaction_id": "b", "timestamp": "2025-07-04 12:00:00", "is_premium": True},
        {"transaction_id": "c", "timestamp": "2025-03-09T08:15:00Z", "is_premium": None},
        {"transaction_id": "d", "timestamp": "20250611"},
        {"transaction_id": "e", "timestamp": "31/12/2025 23:59"},
        {"transaction_id": "f", "timestamp": ""},
        {"transaction_id": "g", "timestamp": None, "price": None},
        {"transaction_id": "g", "timestamp": None, "price": None},
    ])
    tx = {r.transaction_id: r for r in enrich_transactions(raw).collect()}
    assert len(tx) == 7
    assert tx["a"].date is None and tx["d"].date is None and tx["e"].date is None and tx["f"].date is None
    assert tx["b"].date == dt.date(2025, 7, 4) and tx["b"].quarter == 3 and tx["b"].profit_margin == 0.4
    assert tx["c"].date == dt.date(2025, 3, 9) and tx["c"].profit_margin == 0.25
    assert tx["g"].total_amount is None and tx["g"].year is None


def test_quality_rules_count_repeats_and_every_rule(spark):
    raw = _raw(spark, [
        {"transaction_id": "a"}, {"transaction_id": "a"},
        {"transaction_id": "b", "customer_id": None, "quantity": 0},
        {"transaction_id": "c", "city": " Springfield", "state": None, "price": 0.0},
    ])
    got = {r.rule: (r.failing_rows, r.share) for r in quality_counts(raw).collect()}
    assert got["repeated_row"] == (1, 0.25)
    assert got["null_customer_id"][0] == 1 and got["zero_quantity"][0] == 1
    assert got["untrimmed_text"][0] == 1 and got["null_state"][0] == 1 and got["zero_price"][0] == 1
    assert got["bad_timestamp"][0] == 0 and got["null_amount"][0] == 0
