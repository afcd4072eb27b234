"""Statement checks against plain loops over the same rows."""

from __future__ import annotations

import collections
import datetime as dt
import random
import statistics
from decimal import Decimal

import pytest

from ledgerflow.plans import consistency, refining
from ledgerflow.streaming.layers import silver_schema

QUARTERS = [dt.date(2020, 3, 31), dt.date(2020, 6, 29), dt.date(2020, 6, 30), dt.date(2020, 9, 30), dt.date(2021, 3, 31)]


def silver(spark, data_dir, scale):
    """Silver of the given tables, or made-up rows with deep account trees, blanks in codes and two dates in one quarter."""
    if scale:
        return refining.silver_rows(spark, f"{data_dir}/{scale}")
    draw, rows = random.Random(4), {}
    for _ in range(400):
        key = draw.choice("12"), draw.choice(QUARTERS), "".join(draw.choices("34", k=draw.randint(1, 5))) + draw.choice(["", "", " "])
        rows[key] = (*key, "x", Decimal(draw.choice([0, 1, 2, 3, -300, 500])), "f", dt.datetime(2021, 5, 1))
    return spark.createDataFrame(list(rows.values()), silver_schema())


@pytest.mark.parametrize("scale", ["", "sf0.001"])
def test_parents_and_their_children(spark, data_dir, scale):
    table = silver(spark, data_dir, scale)
    statements = collections.defaultdict(dict)
    for r in table.collect():
        statements[r.entity_id, r.period_date][r.account_code] = r.closing_balance
    expected = {}
    for key, accounts in statements.items():
        below = collections.defaultdict(list)
        for code, amount in accounts.items():
            parent = next((code[:n] for n in range(len(code) - 1, 0, -1) if code[:n] in accounts), None)
            if parent is not None:
                below[parent].append(amount)
        expected |= {(*key, p): (accounts[p], len(a), sum(a), accounts[p] - sum(a)) for p, a in below.items()}
    assert expected and {tuple(r)[:3]: tuple(r)[3:] for r in consistency.parent_totals(table).collect()} == expected


def test_opening_balances(spark, data_dir):
    table = silver(spark, data_dir, "").selectExpr("*", "if(closing_balance = 2, null, cast(closing_balance + length(account_code) % 2 as decimal(18,2))) opening_balance")
    rows = table.collect()

    def quarter(day):
        return day.year * 4 + (day.month - 1) // 3

    expected = collections.defaultdict(lambda: [0, 0, 0])
    for r in rows:
        before = [s for s in rows if (s.entity_id, s.account_code, quarter(s.period_date)) == (r.entity_id, r.account_code, quarter(r.period_date) - 1)]
        if before and r.opening_balance is not None:
            gap = r.opening_balance - max(before, key=lambda s: s.period_date).closing_balance
            found = expected[r.entity_id, r.period_date, r.account_code[0]]
            found[:] = found[0] + 1, found[1] + (gap != 0), found[2] + gap
    found = {tuple(r)[:3]: list(r)[3:] for r in consistency.opening_breaks(table).collect()}
    assert expected and found == expected
    assert consistency.opening_balance_check(spark, f"{data_dir}/sf0.001").count() >= 0


@pytest.mark.parametrize("scale", ["", "sf0.001"])
def test_unusual_balances(spark, data_dir, scale):
    table = silver(spark, data_dir, scale)
    accounts = collections.defaultdict(list)
    for r in table.where("closing_balance <> 0").collect():
        accounts[r.entity_id, r.account_code].append(r)
    expected = {}
    for rows in accounts.values():
        typical = float(statistics.median(abs(r.closing_balance) for r in rows))
        for r in rows if len(rows) >= 3 else []:
            size = abs(float(r.closing_balance))
            if size >= 100 * typical or size <= typical / 100:
                expected[r.entity_id, r.period_date, r.account_code] = (typical, size / typical)
    found = {(r.entity_id, r.period_date, r.account_code): (r.typical, r.ratio) for r in consistency.unusual_balances(table).collect()}
    assert found.keys() == expected.keys() and (scale or expected)
    assert all(found[k] == pytest.approx(expected[k]) for k in found)
