"""Physical plans: built-in queries stay in the JVM, filters reach the scan, no pair explosions."""

import pytest

from tributary.plans import audit, cards, employees, files, text, ticks

JVM_ONLY = [cards.transaction_ingest, cards.instalment_candidates, cards.account_hourly_spend,
            cards.hourly_instalment_volume, cards.approx_distinct_accounts_hourly, ticks.stock_window_average,
            ticks.tick_window_changelog, ticks.late_tick_report, ticks.symbol_hourly_ohlc,
            employees.employee_locations, employees.location_headcount, text.word_running_counts,
            text.top_words, files.file_relay, audit.reject_summary]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", JVM_ONLY, ids=lambda q: q.__name__)
def test_builtin_queries_have_no_python_or_pair_joins(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)
    assert not any(node in plan for node in PAIR_NODES)


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(ticks.symbol_tick_counts(spark, sf001))
    assert "ReadSchema" in plan and "topic:string" not in plan


@pytest.mark.parametrize("query", [ticks.tick_ingest, ticks.symbol_hourly_ohlc, ticks.symbol_latest_price],
                         ids=lambda q: q.__name__)
def test_raw_ticks_are_not_shuffled(spark, sf001, query):
    exchanges = _exchanges(_plan(query(spark, sf001)))
    assert exchanges and all("value#" not in line and "topic#" not in line for line in exchanges)


def test_location_versions_are_broadcast(spark, sf001):
    plan = _plan(employees.employee_locations(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def _exchanges(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]


def test_account_counts_never_read_the_payload(spark, sf001):
    plan = _plan(cards.account_transaction_counts(spark, sf001))
    scans = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scans and all("value" not in line for line in scans)


@pytest.mark.parametrize("query", [cards.hourly_instalment_volume, cards.account_hourly_spend,
                                   cards.approx_amount_quantiles, audit.reject_summary],
                         ids=lambda q: q.__name__)
def test_payload_bytes_are_not_shuffled(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert _exchanges(plan)
    assert all("value#" not in line for line in _exchanges(plan))


def test_location_versions_leave_no_gap(spark, sf001):
    from itertools import pairwise

    from tributary.plans import employees
    rows = employees.location_table_versions(spark, sf001).orderBy("loc_id", "valid_from").collect()
    assert rows and {r.loc_id for r in rows} == {r.loc_id for r in employees.current_locations(spark, sf001).collect()}
    for one, following in pairwise(rows):
        assert one.valid_to == (following.valid_from if one.loc_id == following.loc_id else None)
