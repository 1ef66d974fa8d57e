"""Each query with an exact answer equals its reference SQL run by DuckDB."""

import pytest
from pyspark.sql import functions as F

from tests.compare import diff, duck_connection
from tributary.plans import audit, cards, custom, employees, files, offers, staff, text, ticks

CASES = {
    "account_counts_changelog": (cards.account_counts_changelog, cards.ACCOUNT_COUNT_UPDATES_SQL),
    "symbol_silences": (ticks.symbol_silences, ticks.HOUR_LONG_SILENCES_SQL),
    "source_keywords": (text.source_keywords, text.DISTINCTIVE_WORDS_SQL),
    "stream_mirror": (cards.stream_mirror, cards.DISTINCT_CARD_RECORDS_SQL),
    "dedup_redelivered": (cards.dedup_redelivered, cards.EXACTLY_ONCE_LOG_SQL),
    "decode_envelope": (cards.decode_envelope, cards.DECODED_ENVELOPE_SQL),
    "duplicate_submissions": (cards.duplicate_submissions, cards.DUPLICATE_SUBMISSIONS_SQL),
    "partition_throughput": (cards.partition_throughput, cards.PARTITION_HOURLY_LOAD_SQL),
    "account_transaction_counts": (cards.account_transaction_counts, cards.ACCOUNT_RECORD_COUNTS_SQL),
    "account_latest_transaction": (cards.account_latest_transaction, cards.LATEST_RECORD_PER_ACCOUNT_SQL),
    "topic_replay": (cards.topic_replay, cards.REPLAY_UNTIL_MID_MONTH_SQL),
    "tick_ingest": (ticks.tick_ingest, ticks.VALID_TICKS_SQL),
    "stock_window_average": (ticks.stock_window_average, ticks.MINUTE_WINDOW_AVERAGE_SQL),
    "stock_second_average": (ticks.stock_second_average, ticks.SECOND_WINDOW_AVERAGE_SQL),
    "tick_window_recompute": (ticks.tick_window_recompute, ticks.MINUTE_WINDOW_RECOMPUTE_SQL),
    "tick_window_changelog": (ticks.tick_window_changelog, ticks.MINUTE_WINDOW_CHANGELOG_SQL),
    "late_tick_report": (ticks.late_tick_report, ticks.LATE_TICKS_SQL),
    "symbol_latest_price": (ticks.symbol_latest_price, ticks.LATEST_PRICE_PER_SYMBOL_SQL),
    "symbol_tick_counts": (ticks.symbol_tick_counts, ticks.TICK_COUNTS_PER_SYMBOL_SQL),
    "record_audit": (ticks.record_audit, ticks.TICK_AUDIT_LINES_SQL),
    "symbol_hourly_ohlc": (ticks.symbol_hourly_ohlc, ticks.HOURLY_OHLC_SQL),
    "keyed_text_sink": (ticks.keyed_text_sink, ticks.KEYED_TEXT_LINES_SQL),
    "employee_ingest": (employees.employee_ingest, employees.PARSED_EMPLOYEES_SQL),
    "location_ingest": (employees.location_ingest, employees.PARSED_LOCATIONS_SQL),
    "current_locations": (employees.current_locations, employees.LOCATION_TABLE_SQL),
    "lookup_join": (employees.lookup_join, employees.EMPLOYEES_WITH_FINAL_LOCATION_SQL),
    "employee_locations": (employees.employee_locations, employees.EMPLOYEES_WITH_LOCATION_AS_OF_SQL),
    "unmatched_employee_lines": (employees.unmatched_employee_lines, employees.EMPLOYEES_WITHOUT_LOCATION_SQL),
    "location_changelog": (employees.location_changelog, employees.LOCATION_RENAMES_SQL),
    "employee_stays": (employees.employee_stays, employees.STAYS_SQL),
    "location_daily_peaks": (employees.location_daily_peaks, employees.DAILY_PEAKS_SQL),
    "location_headcount": (employees.location_headcount, employees.HEADCOUNT_PER_LOCATION_SQL),
    "word_count_changelog": (text.word_count_changelog, text.TOKEN_COUNTS_SQL),
    "word_count_snapshot": (text.word_count_snapshot, text.WORD_COUNTS_AS_TEXT_SQL),
    "word_running_counts": (text.word_running_counts, text.RUNNING_TOKEN_COUNTS_SQL),
    "top_words": (text.top_words, text.TOP_100_WORDS_SQL),
    "word_counts_by_source": (text.word_counts_by_source, text.WORD_COUNTS_PER_SOURCE_SQL),
    "text_file_ingest": (files.text_file_ingest, files.CONSTANT_KEY_LINES_SQL),
    "keyed_line_ingest": (files.keyed_line_ingest, files.KEYED_LINES_SQL),
    "file_relay": (files.file_relay, files.DROP_FOLDER_SINK_LINES_SQL),
    "conform_records": (staff.conform_records, staff.CONFORMED_STAFF_SQL),
    "avro_employee_roundtrip": (staff.avro_employee_roundtrip, staff.ACCEPTED_EMPLOYEES_SQL),
    "offer_acceptance_rates": (offers.offer_acceptance_rates, offers.ACCEPTANCE_BY_TENURE_SQL),
    "offers_on_open_accounts": (offers.offers_on_open_accounts, offers.OFFERS_ON_OPEN_ACCOUNTS_SQL),
    "offset_gap_audit": (audit.offset_gap_audit, audit.OFFSET_GAPS_SQL),
    "fold_by_key": (custom.fold_by_key, ticks.MINUTE_WINDOW_RECOMPUTE_SQL),
    "map_values": (custom.map_values, custom.EMPLOYEES_REKEYED_BY_LOCATION_SQL),
}

def _rounded_pairs(spark, base_dir):
    return text.word_collocations(spark, base_dir).withColumn("score", F.round("score", 5))


CASES["word_collocations"] = (_rounded_pairs, text.WORD_PAIRS_SQL)

STREAMED = {
    "staff_change_log": (staff.staff_change_log, staff.FIELD_CHANGES_SQL),
    "process_with_state": (custom.process_with_state, text.WORD_COUNTS_SQL),
    "window_average_changelog_stream": (ticks.window_average_changelog_stream, ticks.WINDOW_REVISIONS_BY_DAY_SQL),
    "live_table_join": (custom.live_table_join, employees.EMPLOYEES_WITH_LOCATION_AS_OF_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_equals_reference_sql(spark, sf001, name):
    query, sql = CASES[name]
    assert diff(query(spark, sf001), duck_connection(sf001), sql) is None


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_equals_reference_sql_on_dirty_tables(spark, odd, name):
    query, sql = CASES[name]
    assert diff(query(spark, odd), duck_connection(odd), sql) is None


@pytest.mark.parametrize("name", sorted(STREAMED))
def test_streamed_query_equals_reference_sql(spark, odd, name):
    query, sql = STREAMED[name]
    assert diff(query(spark, odd), duck_connection(odd), sql) is None


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_reject_summary_line_and_tick_topics(spark, data_root, table):
    base = f"{data_root}/{table}"
    rows = audit.reject_summary(spark, base).where("topic <> 'card-transactions'")
    assert diff(rows, duck_connection(base), audit.LINE_AND_TICK_REJECT_COUNTS_SQL) is None
