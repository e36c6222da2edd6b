"""Stream set-up helpers: micro-batch sizing and the state store choice."""

from loanframe.streaming.arrivals import distinct_arrivals
from loanframe.streaming.source import ROCKSDB_PROVIDER, STATE_PROVIDER, prefer_rocksdb_state, wave_bytes


def test_wave_bytes_is_one_wave_of_scan_tasks(spark):
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "64m")
        assert wave_bytes(spark) == 64 * 1024 * 1024 * spark.sparkContext.defaultParallelism
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_state_store_choice_respects_the_session(spark):
    chosen = spark.conf.get(STATE_PROVIDER, None)
    try:
        heap = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
        spark.conf.set(STATE_PROVIDER, heap)
        prefer_rocksdb_state(spark)
        assert spark.conf.get(STATE_PROVIDER) == heap
        spark.conf.unset(STATE_PROVIDER)
        prefer_rocksdb_state(spark)
        assert spark.conf.get(STATE_PROVIDER) == ROCKSDB_PROVIDER
    finally:
        if chosen is None:
            spark.conf.unset(STATE_PROVIDER)
        else:
            spark.conf.set(STATE_PROVIDER, chosen)


def test_distinct_arrivals_keep_rows_that_differ_anywhere_but_only_two_columns(spark):
    rows = [(1, -3, "x", 5, None), (1, -3, "x", None, 5), (1, -3, "x", 5, None), (None, None, None, None, None), (None, None, None, None, None), (2, -3, "x", 5, None)]
    df = spark.createDataFrame(rows, "sk_id_prev long, months_balance long, loaded_at string, a long, b long")
    got = distinct_arrivals(df)
    assert got.columns == ["months_balance", "loaded_at"]
    assert sorted(map(tuple, got.collect()), key=str) == [(-3, "x")] * 3 + [(None, None)]
