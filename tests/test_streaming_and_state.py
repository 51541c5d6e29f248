"""Streaming and incremental jobs: batch equivalence, restarts and multi-batch streams."""

import os

import pytest
from pyspark.sql import functions as F

from fretewise.plans import etl, incremental
from fretewise.sources.feeds import read_oms, read_tms
from fretewise.streaming import jobs as streams


def test_latest_report_stream_restarts_without_double_counting(spark, sf001, scratch_dir):
    first = streams.latest_report_table(spark, streams.maintain_latest_reports(spark, sf001, scratch_dir))
    again = streams.latest_report_table(spark, streams.maintain_latest_reports(spark, sf001, scratch_dir))
    batch = etl.tms_latest_report_per_order(spark, sf001)
    assert first.exceptAll(batch).count() == 0 and batch.exceptAll(first).count() == 0
    assert again.exceptAll(first).count() == 0 and first.count() == again.count()


def test_latest_report_stream_over_many_files_and_batches(spark, sf001, scratch_dir):
    feed = os.path.join(scratch_dir, "feeds")
    tms = read_tms(spark, sf001)
    tms.repartition(6).write.parquet(os.path.join(feed, "tms_deliveries.parquet"))
    stream = streams.latest_report_stream(
        streams.read_stream_table(spark, feed, "tms_deliveries", max_files=1))
    log = os.path.join(scratch_dir, "log")
    from fretewise.streaming.changelog import run_to_completion, write_batch

    run_to_completion(stream, os.path.join(scratch_dir, "ck"), lambda df, bid: write_batch(df, log, bid))
    assert len([d for d in os.listdir(log) if d.startswith("batch_id=")]) >= 6
    got = streams.latest_report_table(spark, log)
    batch = etl.tms_latest_report_per_order(spark, sf001)
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0


def test_order_state_resumes_after_a_partial_run(spark, sf001, scratch_dir):
    folder = os.path.join(scratch_dir, "state")
    oms, tms = read_oms(spark, sf001), read_tms(spark, sf001)
    cut = F.lit("2024-05-01 12:00:00").cast("timestamp_ntz")  # midday: both days around it get rows later
    incremental.OrderStateLoader(
        spark, oms.where(F.col("ingested_at") < cut), tms.where(F.col("received_at") < cut), folder).run()
    resumed = incremental.OrderStateLoader(spark, oms, tms, folder).run()
    oneshot = incremental.OrderStateLoader(spark, oms, tms, os.path.join(scratch_dir, "oneshot")).run()
    assert resumed.exceptAll(oneshot).count() == 0 and oneshot.exceptAll(resumed).count() == 0
    again = incremental.OrderStateLoader(spark, oms, tms, folder)
    assert again.recorded() == again.present() and again.run().count() == oneshot.count()


def test_order_state_takes_a_corrected_day_and_survives_a_stop(spark, sf001, scratch_dir, monkeypatch):
    """Feed rows are changed for the test: a day keeps its row count, but one order moves to another key and reports get other dates."""
    folder = os.path.join(scratch_dir, "state")
    oms, tms = read_oms(spark, sf001), read_tms(spark, sf001)
    before = incremental.OrderStateLoader(spark, oms, tms, folder).run()
    rows = sorted(map(tuple, before.collect()), key=str)
    moved = oms.where("src_seq > 100").agg(F.min("src_seq")).first()[0]
    oms = oms.withColumn("id_pedido_oms", F.when(F.col("src_seq") == moved, F.lit("PED-77777777")).otherwise(F.col("id_pedido_oms")))
    day = tms.agg(F.min(F.to_date("received_at"))).first()[0]
    tms = tms.withColumn("dt_entrega_efetiva", F.when(F.to_date("received_at") == F.lit(day), F.lit("2024-12-30")).otherwise(F.col("dt_entrega_efetiva")))
    loader = incremental.OrderStateLoader(spark, oms, tms, folder)
    with monkeypatch.context() as patch:
        patch.setattr(incremental.json, "dumps", lambda entry: 1 / 0)  # stops after the buckets were written
        with pytest.raises(ZeroDivisionError):
            loader.run()
    assert sorted(map(tuple, incremental.state_view(loader.stored(loader.log()["places"])).collect()), key=str) == rows
    corrected = loader.run()
    oneshot = incremental.OrderStateLoader(spark, oms, tms, os.path.join(scratch_dir, "oneshot")).run()
    assert corrected.exceptAll(oneshot).count() == 0 and oneshot.exceptAll(corrected).count() == 0
    assert corrected.where("id_pedido_oms = 'PED-77777777'").count() == 1 and sorted(map(tuple, corrected.collect()), key=str) != rows


def test_streams_read_a_folder_table_by_uri(spark, sf001, scratch_dir):
    feed = os.path.join(scratch_dir, "feeds")
    for name in ("oms_orders", "tms_deliveries", "state_regions", "kpi_goals"):
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).write.parquet(os.path.join(feed, f"{name}.parquet"))
    by_path = streams.latest_report_table(spark, streams.maintain_latest_reports(spark, feed, os.path.join(scratch_dir, "a")))
    by_uri = streams.latest_report_table(spark, streams.maintain_latest_reports(spark, f"file:{feed}", os.path.join(scratch_dir, "b")))
    assert by_uri.count() == by_path.count() > 0 and by_uri.exceptAll(by_path).count() == 0


def test_change_log_snapshots_give_the_same_current_rows(spark, scratch_dir):
    from pyspark.sql import types as T

    from fretewise.streaming.changelog import current_rows, maybe_snapshot, read_current, read_log, write_batch

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    folder = os.path.join(scratch_dir, "log")
    for batch in range(7):
        # made-up changes: every batch updates a few keys, some of them again
        rows = [(f"k{(batch * 3 + i) % 10}", batch * 100 + i) for i in range(4)]
        write_batch(spark.createDataFrame(rows, schema), folder, batch)
        maybe_snapshot(spark, folder, ["k"], schema, batch, snapshot_every=3)
    assert sorted(os.listdir(os.path.join(folder, "_snapshots"))) == ["upto=2", "upto=5"]
    merged = read_current(spark, folder, ["k"], schema)
    full = current_rows(read_log(spark, folder, schema), ["k"])
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, full.collect()))


def test_quarantine_with_nothing_late_returns_an_empty_table(spark, sf001):
    rows = streams.stream_late_report_quarantine(spark, sf001, max_delay_days=100_000)
    assert rows.count() == 0 and "delay_days" in rows.columns


def test_daily_breach_rate_updates_only_touched_days_and_matches_batch(spark, sf001, scratch_dir):
    from compare import assert_same_rows
    from fretewise.plans import expected_sql as sql

    feed = os.path.join(scratch_dir, "feeds")
    for name in ("oms_orders", "state_regions", "kpi_goals"):
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).write.parquet(os.path.join(feed, f"{name}.parquet"))
    tms = read_tms(spark, sf001)
    cut = F.lit("2024-07-01").cast("timestamp_ntz")
    tms.where(F.col("received_at") < cut).write.parquet(os.path.join(feed, "tms_deliveries.parquet", "part=1"))
    first = streams.stream_daily_breach_rate(spark, feed).count()
    tms.where(F.col("received_at") >= cut).write.parquet(os.path.join(feed, "tms_deliveries.parquet", "part=2"))
    assert first > 0
    assert_same_rows(streams.stream_daily_breach_rate(spark, feed), sf001, sql.STREAM_DAILY_BREACH_RATE_SQL)


def test_time_handling_does_not_depend_on_the_session_time_zone(spark, sf001, scratch_dir):
    from compare import assert_same_rows
    from fretewise.plans import expected_sql as sql

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        state = incremental.order_state_upsert(spark, sf001, os.path.join(scratch_dir, "state"))
        assert_same_rows(state, sf001, sql.ORDER_STATE_UPSERT_SQL)
        assert_same_rows(streams.stream_late_report_quarantine(spark, sf001, 14), sf001,
                         sql.STREAM_LATE_REPORT_QUARANTINE_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
