"""Streams give the batch answer, whatever the micro-batch split."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from claimrisk.operators.current import current_lines, labelled
from claimrisk.operators.woe import category_counts
from claimrisk.functions.columns import age_group
from claimrisk.sources.schemas import DAILY_FEED
from claimrisk.sources.tables import read_feed, read_history
from claimrisk.sources.writers import replace_partitions
from claimrisk.streaming.audit import stream_row_count_audit
from claimrisk.streaming.intake import merge_first_arrivals, read_first_arrivals, stream_feed_intake
from claimrisk.streaming.woe_counts import VARIABLES, merge_versions, stream_woe_counts


FEED_KEYS = "feed_date date, received_at timestamp_ntz, hc_claim_id long, seq int"


def _first_rows(feed):
    first = feed.groupBy("hc_claim_id", "seq").agg(F.min("received_at").alias("received_at"))
    return feed.join(first, ["hc_claim_id", "seq", "received_at"]).distinct()


def _same(got, want):
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_intake_keeps_first_arrival_in_any_order_and_over_restarts(spark, small_tables, store):
    feed = read_feed(spark, small_tables)
    for part in range(2):  # rows of all days and times in either file
        rows = feed.where(F.pmod(F.xxhash64("received_at", "hc_claim_id"), F.lit(2)) == part)
        rows.coalesce(1).write.parquet(f"{store}/tables/daily_feed_{part}.parquet")
        # The second run goes on from the first one's checkpoint.
        got = stream_feed_intake(spark, f"{store}/tables", store=store)
    _same(got, _first_rows(feed))


def test_intake_moves_lines_between_days_and_repeats_a_stopped_batch(spark, store):
    def rows(*of):  # made-up feed rows: (feed day, day received, claim)
        keys = [(dt.date(2026, 1, d), dt.datetime(2026, 1, r), c, 1) for d, r, c in of]
        return spark.createDataFrame([], DAILY_FEED).unionByName(spark.createDataFrame(keys, FEED_KEYS), allowMissingColumns=True)

    def stored():
        return sorted((r.hc_claim_id, r.feed_date.day, r.received_at.day) for r in read_first_arrivals(spark, f"{store}/table").collect())

    merge_first_arrivals(rows((5, 5, 1), (6, 6, 2), (6, 7, 2)), 0, store)
    assert stored() == [(1, 5, 5), (2, 6, 6)]
    # Claim 1 was received earlier for another day, which leaves day 5 without rows.
    for _ in range(2):
        merge_first_arrivals(rows((4, 4, 1), (7, 8, 2), (6, 9, 3)), 1, store)
        assert stored() == [(1, 4, 4), (2, 6, 6), (3, 6, 9)]
    # Stopped after only one of the changed days was replaced: day 4 still lacks claim 1's row.
    days = rows((5, 5, 1), (6, 6, 2))
    replace_partitions(days, f"{store}/table", ["feed_date"])
    merge_first_arrivals(rows((4, 4, 1), (7, 8, 2), (6, 9, 3)), 1, store)
    assert stored() == [(1, 4, 4), (2, 6, 6), (3, 6, 9)]
    merge_first_arrivals(rows((9, 9, 1)), 2, store)
    assert stored() == [(1, 4, 4), (2, 6, 6), (3, 6, 9)]


def test_stream_audit_counts(spark, small_tables, store):
    got = {(r["feed_date"], r["lob"]): (r["row_count"], r["run_status"]) for r in stream_row_count_audit(spark, small_tables, store=store).collect()}
    feed = read_feed(spark, small_tables)
    for r in feed.groupBy("feed_date", "lob").count().collect():
        assert got[(r["feed_date"], r["lob"])][0] == r["count"]
    for (day, lob), (n, status) in got.items():
        assert status == (1 if n > 10 else 3)
    days = {d for d, _ in got}
    for d in days:
        for lob in ("Commercial", "Medicare", "MediAid"):
            assert (d, lob) in got


def test_stream_woe_counts_equal_batch_counts(spark, small_tables, store):
    got = stream_woe_counts(spark, small_tables, store=store)
    lines = labelled(current_lines(read_history(spark, small_tables))).withColumn("age_group", age_group("mem_age"))
    want = category_counts(lines, VARIABLES)
    cols = ["lob", "variable_name", "category", "count", "event"]
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0
    assert want.select(*cols).exceptAll(got.select(*cols)).count() == 0


def test_stream_woe_counts_replace_versions_over_batches_and_repeats(spark, small_tables, store):
    history = read_history(spark, small_tables)
    for part in range(3):  # versions of a line lie in different files, in any order
        rows = history.where(F.pmod(F.xxhash64("loaded_at", "hc_claim_id"), F.lit(3)) == part)
        rows.coalesce(1).write.parquet(f"{store}/tables/claim_history_{part}.parquet")
    got = stream_woe_counts(spark, f"{store}/tables", store=store, files_per_batch=1)
    want = category_counts(labelled(current_lines(history)).withColumn("age_group", age_group("mem_age")), VARIABLES)
    _same(got, want)
    last = spark.read.parquet(f"{store}/tables/claim_history_2.parquet")
    merge_versions(last, 3, f"{store}/streams/woe_counts")  # rows that are known already, as a later batch
    _same(got, want)


def test_a_micro_batch_takes_many_files(spark, small_tables, store):
    read_feed(spark, small_tables).repartition(12).write.parquet(f"{store}/tables/daily_feed.parquet")
    counts = {(r.feed_date, r.lob): r.row_count for r in stream_row_count_audit(spark, f"{store}/tables", store=store).collect()}
    assert sum(counts.values()) == read_feed(spark, small_tables).count()
    commits = spark.read.text(f"{store}/streams/feed_audit/checkpoint/commits").select(F.input_file_name()).distinct()
    assert commits.count() == 1
