"""Streams over files that arrive in several deliveries equal the batch results."""

from __future__ import annotations

import time
from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerflow import jobs
from ledgerflow.operators import reports as R
from ledgerflow.operators import rules as RU
from ledgerflow.operators import settlement as S
from ledgerflow.schemas import TABLES
from ledgerflow.session import work_dir
from ledgerflow.sources import ingest as I
from ledgerflow.sources.tables import read_tables
from ledgerflow.streaming import jobs as ST

from .conftest import duck_rows, scale_dir, spark_rows


@pytest.fixture(scope="module")
def small(spark):
    return read_tables(spark, scale_dir("sf0.001"))


def deliver(spark, df, parts, name, overlap=0.0):
    """Write ``df`` as ``parts`` files in ``tx_time`` order, one delivery after another.

    With ``overlap``, each delivery also repeats that share of the previous one,
    as a redelivery would.
    """
    folder = work_dir(spark, f"landing-{name}")
    order = "tx_time" if "tx_time" in df.columns else df.columns[0]
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order, df.columns[0])))
    for p in range(1, parts + 1):
        piece = ranked.where(F.col("_part") == p)
        if overlap and p > 1:
            piece = piece.unionByName(ranked.where(F.col("_part") == p - 1).sample(fraction=overlap, seed=p))
        piece.drop("_part").coalesce(1).write.mode("append").parquet(folder)
        time.sleep(1.1)
    return folder


def one_file_per_batch():
    return ST.Trigger(available_now=True, max_files_per_trigger=1)


@pytest.mark.parametrize("every", [1, 2, 50])
def test_stream_settlement_in_time_ordered_batches_equals_one_batch(spark, small, every):
    src = deliver(spark, small["payments"], 3, "settle")
    state, ck = work_dir(spark, "st-state"), work_dir(spark, "st-ck")
    args = (spark, src, small["accounts"], small["devices"], small["auth_responses"], state, ck)
    ST.stream_settlement(*args, trigger=one_file_per_batch(), snapshot_every=every)
    got = spark_rows(ST.settled_outcomes(spark, state))
    run = S.settle(small["payments"], small["accounts"], small["devices"], small["auth_responses"])
    want = spark_rows(S.settle_batch_view(run))
    assert got == want
    # The stored state after the last micro-batch holds the batch run's closing balances.
    balances, _ = ST._state_before(spark, state, 2**62, S.account_state(small["accounts"]))
    assert spark_rows(balances.select("account_id", "balance")) == spark_rows(
        run.balances.select("account_id", "closing_balance")
    )
    # Each account's last recorded change is its closing balance.
    changes = ST.settlement_balance_changes(spark, state)
    assert changes.select("batch").distinct().count() > 1
    latest = changes.groupBy("account_id").agg(F.max_by("balance", "batch").alias("balance"))
    closing = {r.account_id: r.closing_balance for r in run.balances.collect()}
    assert all(closing[r.account_id] == r.balance for r in latest.collect())
    # A restart from the checkpoint finds nothing new and changes nothing.
    ST.stream_settlement(*args, trigger=one_file_per_batch(), snapshot_every=every)
    assert spark_rows(ST.settled_outcomes(spark, state)) == want


def test_stream_risk_summary_counts_redelivered_flags_once(spark, small):
    tags = small["risk_tag"].withColumn("tx_time", F.col("flagged_at"))
    src = deliver(spark, tags.drop("tx_time"), 3, "tags", overlap=0.5)
    out, ck = work_dir(spark, "rs-out"), work_dir(spark, "rs-ck")
    ST.stream_risk_summary(spark, src, out, ck, one_file_per_batch())
    assert spark_rows(ST.published_risk_summary(spark, out)) == spark_rows(R.risk_summary(small["risk_tag"]))


@pytest.mark.parametrize("every", [1, 2, 50])
def test_stream_daily_volume_and_validation(spark, small, every):
    src = deliver(spark, small["payments"], 3, "pays", overlap=0.3)
    out, ck = work_dir(spark, "vol-out"), work_dir(spark, "vol-ck")
    want_volume = spark_rows(RU.daily_customer_volume(small["payments"], small["accounts"]))
    ST.stream_daily_customer_volume(spark, src, small["accounts"], out, ck, one_file_per_batch(), snapshot_every=every)
    assert spark_rows(ST.daily_customer_volume_table(spark, out)) == want_volume
    # A restart from the checkpoint counts nothing twice.
    ST.stream_daily_customer_volume(spark, src, small["accounts"], out, ck, one_file_per_batch(), snapshot_every=every)
    assert spark_rows(ST.daily_customer_volume_table(spark, out)) == want_volume
    if every != 1:
        return
    stored, quarantine, ck2 = work_dir(spark, "val-out"), work_dir(spark, "val-q"), work_dir(spark, "val-ck")
    ST.stream_payment_validation(spark, src, small["accounts"], stored, quarantine, ck2, one_file_per_batch())
    want = I.validate_payments(small["payments"], small["accounts"]).accepted
    assert spark_rows(spark.read.parquet(stored)) == spark_rows(want)
    assert spark.read.parquet(quarantine).where(F.size("reasons") == 0).count() == 0


def test_stream_alerts_and_matching(spark, small):
    src = deliver(spark, small["payments"], 2, "alerts", overlap=0.3)
    out, ck = work_dir(spark, "al-out"), work_dir(spark, "al-ck")
    ST.stream_untrusted_device_alerts(spark, src, small["accounts"], small["devices"], out, ck, one_file_per_batch())
    trust = RU.device_trust(small["payments"], small["accounts"], small["devices"]).where(~F.col("trusted"))
    assert sorted(r.tx_id for r in spark.read.parquet(out).collect()) == sorted(r.tx_id for r in trust.collect())
    answers = small["auth_responses"].withColumn("tx_time", F.col("responded_at"))
    asrc = deliver(spark, answers.drop("tx_time"), 2, "answers", overlap=0.3)
    mout, mck = work_dir(spark, "m-out"), work_dir(spark, "m-ck")
    want = duck_rows(scale_dir("sf0.001"), ST.AUTH_MATCHING_SQL)
    for _ in range(2):  # the second run restarts from the checkpoint and adds nothing
        ST.stream_auth_matching(spark, src, asrc, mout, mck, trigger=one_file_per_batch())
        assert spark_rows(ST.finish_auth_matching(spark, mout)) == want
    # The stream itself gives every match.
    assert spark.read.parquet(f"{mout}/answered").count() == sum(answered for _, answered, *_ in want) > 0


def test_matching_window_and_late_arrivals(spark):
    # Made-up transfers and answers: 1 is answered in time, 2 too late, 3 long before, 4 never;
    # transfer 3 arrives after much newer ones.
    at = lambda day: datetime(2026, 12, day, tzinfo=timezone.utc)
    pay = lambda tx, day: (tx, 1, None, 2, Decimal(5), "online", "pending", at(day))
    pays, answers = work_dir(spark, "late-pays"), work_dir(spark, "late-answers")
    for rows in ([pay(1, 20), pay(2, 20), pay(4, 28)], [pay(3, 5), pay(1, 20)]):
        spark.createDataFrame(rows, TABLES["payments"]).coalesce(1).write.mode("append").parquet(pays)
    given = [(1, True, "OTP", at(22)), (2, True, "OTP", at(23)), (3, True, "OTP", at(1))]
    spark.createDataFrame(given, TABLES["auth_responses"]).coalesce(1).write.parquet(answers)
    out = work_dir(spark, "late-out")
    ST.stream_auth_matching(spark, pays, answers, out, work_dir(spark, "late-ck"), trigger=one_file_per_batch())
    got = {r.tx_id: r.answered for r in ST.finish_auth_matching(spark, out).collect()}
    assert got == {1: True, 2: False, 3: True, 4: False}


def test_stream_failure_leaderboard(spark, small):
    auth = deliver(spark, small["auth_log"].withColumnRenamed("auth_time", "tx_time"), 2, "auth", overlap=0.3)
    # The landing files carry the declared column name again.
    fixed = work_dir(spark, "auth-fixed")
    spark.read.parquet(auth).withColumnRenamed("tx_time", "auth_time").write.parquet(fixed)
    tags = deliver(spark, small["risk_tag"], 2, "flags", overlap=0.3)
    out, ck = work_dir(spark, "lb-out"), work_dir(spark, "lb-ck")
    ST.stream_failure_leaderboard(spark, fixed, tags, small["payments"], small["accounts"], out, ck, trigger=one_file_per_batch())
    want = spark_rows(R.failure_leaderboard(small["payments"], small["accounts"], small["auth_log"], small["risk_tag"]))
    assert spark_rows(ST.published_leaderboard(spark, out)) == want
    # A restart from the checkpoint counts nothing twice.
    ST.stream_failure_leaderboard(spark, fixed, tags, small["payments"], small["accounts"], out, ck, trigger=one_file_per_batch())
    assert spark_rows(ST.published_leaderboard(spark, out)) == want


def test_leaderboard_from_previous_leaders_and_changed_counts(spark):
    # Made-up counts over three micro-batches: ranking the previous top five with
    # the changed counts equals ranking every count so far.
    out = work_dir(spark, "lb-merge")
    keys = "fail_type string, customer_id long, total_failures long"
    batches = [
        [("PIN", c, 10 - c) for c in range(1, 9)] + [(R.UNTRUSTED_LABEL, 1, 3), (R.UNTRUSTED_LABEL, 2, 3)],
        [("PIN", 8, 20), ("PIN", 7, 4), ("OTP", 5, 1), (R.UNTRUSTED_LABEL, 3, 9)],
        [("PIN", 6, 9), ("PIN", 1, 9)],
    ]
    everything = {}
    leaders = None
    for i, rows in enumerate(batches):
        ST.merge_leaderboard(spark.createDataFrame(rows, keys), leaders).write.parquet(f"{out}/batch={i}")
        leaders = ST.published_leaderboard(spark, out)
        everything.update({(t, c): n for t, c, n in rows})
        full = spark.createDataFrame([(t, c, n) for (t, c), n in everything.items()], keys)
        want = R.leaderboard_from_tops(
            R.top_auth_failures(full.where(F.col("fail_type") != R.UNTRUSTED_LABEL).withColumnRenamed("fail_type", "auth_type")),
            R.top_untrusted_customers(full.where(F.col("fail_type") == R.UNTRUSTED_LABEL)),
        )
        assert spark_rows(ST.published_leaderboard(spark, out)) == spark_rows(want)


def test_registered_stream_jobs_run_over_the_extract_files(spark):
    root = scale_dir("sf0.001")
    assert spark_rows(jobs.stream_risk_summary(spark, root)) == spark_rows(jobs.risk_summary(spark, root))


def test_volume_snapshot_of_a_replayed_batch_reads_only_earlier_snapshots(spark):
    # Made-up totals: batch 0 is a complete snapshot, batch 1 wrote an update
    # and a snapshot, and is then replayed.
    out = work_dir(spark, "vol-replay")
    schema = "customer_id long, day date, volume decimal(28,2)"
    day = F.to_date(F.lit("2026-12-01"))
    first = spark.createDataFrame([(1, 5), (2, 7)], "customer_id long, v long").select(
        "customer_id", day.alias("day"), F.col("v").cast("decimal(28,2)").alias("volume")
    )
    first.write.parquet(f"{out}/updates/batch=0")
    first.write.parquet(f"{out}/snapshot/batch=0")
    update = spark.createDataFrame([(2, 9)], "customer_id long, v long").select(
        "customer_id", day.alias("day"), F.col("v").cast("decimal(28,2)").alias("volume")
    )
    update.write.parquet(f"{out}/updates/batch=1")
    ST._latest_totals(spark, out, 2, snapshots_before=1).write.parquet(f"{out}/snapshot/batch=1")
    rebuilt = ST._latest_totals(spark, out, 2, snapshots_before=1)
    assert rebuilt.schema.simpleString() == spark.createDataFrame([], schema).schema.simpleString()
    assert sorted((r.customer_id, int(r.volume)) for r in rebuilt.collect()) == [(1, 5), (2, 9)]
    assert sorted((r.customer_id, int(r.volume)) for r in ST.daily_customer_volume_table(spark, out).collect()) == [(1, 5), (2, 9)]
