"""Structured Streaming versions of the banking jobs.

Each function starts one or more streaming queries over Parquet files
arriving under a path (a folder or glob), runs them with the given trigger
and returns the handles.  Sources are read with the declared schemas; every
query keeps its progress and state in its own checkpoint folder, so a
restart resumes from the last committed micro-batch without counting
anything twice.

State:

* Redelivered rows are dropped by ``dropDuplicates`` on the table key.  No
  watermark is used where a late row must still count (daily volumes,
  settlement, validation), so that state is kept for every key seen; run
  with the RocksDB state store provider at scale.
* Authentication matching is a stream-stream join that keeps waiting transfers
  and early answers as state, so rows match in whatever order they arrive.
* Settlement cannot be expressed as keyed state (a transfer debits one
  account and credits another), so each micro-batch runs the batch
  settlement in ``foreachBatch`` from the balances and daily volumes stored
  by earlier micro-batches: a periodic full snapshot plus the changes
  written since.  Outputs are written under ``batch=<id>`` and marked
  complete last, so a replayed micro-batch overwrites its own output and
  changes nothing else.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions.expressions import utc_day
from ledgerflow.operators import reports as R
from ledgerflow.operators import rules as RU
from ledgerflow.operators import settlement as S
from ledgerflow.operators.common import owners
from ledgerflow.operators.tables import reason_flags, reasons_array
from ledgerflow.policy import DEFAULT_POLICY, Policy
from ledgerflow.schemas import TABLES
from ledgerflow.session import cut_lineage


@dataclass
class Trigger:
    """How a query is triggered: ``available_now`` drains what has arrived, else a fixed interval."""

    available_now: bool = True
    interval: str = "1 minute"
    max_files_per_trigger: int | None = None

    def apply(self, writer):
        return writer.trigger(availableNow=True) if self.available_now else writer.trigger(processingTime=self.interval)


def read_stream(spark: SparkSession, path: str, table: str, trigger: Trigger | None = None) -> DataFrame:
    """A stream of a banking table's rows from Parquet files arriving under ``path``."""
    reader = spark.readStream.schema(TABLES[table])
    if trigger is not None and trigger.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", trigger.max_files_per_trigger)
    return reader.parquet(path)


def _run(queries: list[StreamingQuery], trigger: Trigger) -> list[StreamingQuery]:
    if trigger.available_now:
        for q in queries:
            q.awaitTermination()
            if q.exception() is not None:
                raise q.exception()
    return queries


def stream_risk_summary(
    spark: SparkSession, risk_tag_path: str, out: str, checkpoint: str, trigger: Trigger = Trigger()
) -> list[StreamingQuery]:
    """Keep the flag summary by reason and severity published after every micro-batch.

    A flag delivered twice counts once, whichever micro-batches carry the
    copies.  Each micro-batch publishes the full summary (a handful of groups)
    under ``batch=<id>``, so a reader always finds a complete one.  Read it with
    :func:`published_risk_summary`.
    """
    flags = read_stream(spark, risk_tag_path, "risk_tag", trigger).dropDuplicates(["risk_id"])
    counts = flags.groupBy("tag_reason", "severity").agg(F.count(F.lit(1)).alias("total_failures"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    q = trigger.apply(
        counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    ).start()
    return _run([q], trigger)


def published_risk_summary(spark: SparkSession, out: str) -> DataFrame:
    """The latest summary published by :func:`stream_risk_summary`."""
    return _latest_published(spark, out, "tag_reason string, severity smallint, total_failures long")


def stream_failure_leaderboard(
    spark: SparkSession,
    auth_log_path: str,
    risk_tag_path: str,
    payments: DataFrame,
    accounts: DataFrame,
    out: str,
    checkpoint: str,
    policy: Policy = DEFAULT_POLICY,
    trigger: Trigger = Trigger(),
) -> list[StreamingQuery]:
    """Keep the failure leaderboard published as authentication records and flags arrive.

    Both streams are joined to the payment and account tables, reduced to one
    ``(fail_type, customer_id, key)`` row per record or flag, deduplicated by
    key and counted in update mode, so a micro-batch sees only the counts it
    changed.  Counts never fall, so a customer whose count did not change
    cannot overtake the previous leaders: each micro-batch ranks the
    previous leaderboard together with the changed counts and publishes the
    result under ``batch=<id>``.  Read it with :func:`published_leaderboard`.
    """
    failed = payments.where(F.col("status") == "failed").select("tx_id", "account_id").dropDuplicates(["tx_id"])
    pays = payments.select("tx_id", "account_id").dropDuplicates(["tx_id"])
    own = owners(accounts)
    auth = (
        read_stream(spark, auth_log_path, "auth_log", trigger)
        .join(failed, "tx_id")
        .join(own, "account_id")
        .select(F.col("auth_type").alias("fail_type"), "customer_id", F.concat(F.lit("a"), F.col("auth_id")).alias("key"))
    )
    flags = (
        read_stream(spark, risk_tag_path, "risk_tag", trigger)
        .where(F.col("severity") == R.UNTRUSTED_SEVERITY)
        .join(pays, "tx_id")
        .join(own, "account_id")
        .select(F.lit(R.UNTRUSTED_LABEL).alias("fail_type"), "customer_id", F.concat(F.lit("r"), F.col("risk_id")).alias("key"))
    )
    counts = (
        auth.unionByName(flags)
        .dropDuplicates(["key"])
        .groupBy("fail_type", "customer_id")
        .agg(F.count(F.lit(1)).alias("total_failures"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        earlier = _batches_done(spark, out, batch_id)
        leaders = spark.read.parquet(f"{out}/batch={earlier[-1]}") if earlier else None
        merge_leaderboard(batch, leaders, policy).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    q = trigger.apply(
        counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)
    ).start()
    return _run([q], trigger)


LEADERBOARD_SCHEMA = "fail_type string, customer_id long, total_failures long"


def merge_leaderboard(changed: DataFrame, leaders: DataFrame | None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The leaderboard after ``changed`` counts ``(fail_type, customer_id, total_failures)``.

    ``leaders`` is the previous leaderboard.  Counts only grow, so the new
    leaders are among the previous ones and the changed counts; a changed
    count replaces the previous one of its customer and type.
    """
    keys = ["fail_type", "customer_id"]
    candidates = changed.select(*keys, "total_failures")
    if leaders is not None:
        kept = leaders.select(*keys, "total_failures").join(candidates.select(*keys), keys, "left_anti")
        candidates = kept.unionByName(candidates)
    by_type = R.top_auth_failures(
        candidates.where(F.col("fail_type") != R.UNTRUSTED_LABEL).withColumnRenamed("fail_type", "auth_type"), policy
    )
    untrusted = R.top_untrusted_customers(candidates.where(F.col("fail_type") == R.UNTRUSTED_LABEL), policy)
    return R.leaderboard_from_tops(by_type, untrusted)


def published_leaderboard(spark: SparkSession, out: str) -> DataFrame:
    """The latest leaderboard published by :func:`stream_failure_leaderboard`."""
    return _latest_published(spark, out, LEADERBOARD_SCHEMA)


def _latest_published(spark: SparkSession, out: str, schema: str) -> DataFrame:
    done = _batches_done(spark, out, 2**62)
    return spark.read.parquet(f"{out}/batch={done[-1]}") if done else spark.createDataFrame([], schema)


def stream_daily_customer_volume(
    spark: SparkSession,
    payments_path: str,
    accounts: DataFrame,
    out: str,
    checkpoint: str,
    trigger: Trigger = Trigger(),
    snapshot_every: int = 50,
) -> list[StreamingQuery]:
    """Each customer's successful volume per UTC day, updated as payments arrive.

    Late rows update their own (old) day: there is no watermark, so no row is
    dropped.  The aggregate runs in update mode, so a micro-batch writes only
    the ``(customer_id, day)`` totals it changed, under ``updates/batch=<id>``;
    every ``snapshot_every`` micro-batches the totals are folded into a full
    snapshot.  Read the table with :func:`daily_customer_volume_table`.
    """
    pays = (
        read_stream(spark, payments_path, "payments", trigger)
        .where(F.col("status") == "success")
        .dropDuplicates(["tx_id"])
        .join(owners(accounts), "account_id")
    )
    volume = pays.groupBy("customer_id", utc_day("tx_time").alias("day")).agg(
        F.sum(F.abs("amount")).cast("decimal(28,2)").alias("volume")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/updates/batch={batch_id}")
        if batch_id % snapshot_every == 0:
            table = _latest_totals(spark, out, batch_id + 1, snapshots_before=batch_id)
            table.write.mode("overwrite").parquet(f"{out}/snapshot/batch={batch_id}")

    q = trigger.apply(
        volume.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)
    ).start()
    return _run([q], trigger)


def _batches_done(spark: SparkSession, folder: str, before: int) -> list[int]:
    """Ids below ``before`` of ``batch=<id>`` parts of ``folder`` that were written completely."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(folder)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(base):
        return []
    done = []
    for st in fs.listStatus(base):
        name = st.getPath().getName()
        if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            b = int(name[len("batch="):])
            if b < before:
                done.append(b)
    return sorted(done)


def _latest_totals(spark: SparkSession, out: str, before: int, snapshots_before: int | None = None) -> DataFrame:
    """Daily volumes after the micro-batches below ``before``: last snapshot, then newer totals per key.

    ``snapshots_before`` excludes later snapshots, so a replayed micro-batch
    never reads the snapshot it is about to overwrite.
    """
    snaps = _batches_done(spark, f"{out}/snapshot", before if snapshots_before is None else snapshots_before)
    updates = _batches_done(spark, f"{out}/updates", before)
    schema = "customer_id long, day date, volume decimal(28,2)"
    base = spark.read.parquet(f"{out}/snapshot/batch={snaps[-1]}") if snaps else spark.createDataFrame([], schema)
    tail = [b for b in updates if not snaps or b > snaps[-1]]
    if not tail:
        return base
    newer = _read_batches(spark, f"{out}/updates", tail)
    latest = newer.groupBy("customer_id", "day").agg(F.max_by("volume", "batch").alias("volume"))
    return base.join(latest, ["customer_id", "day"], "left_anti").unionByName(latest)


def daily_customer_volume_table(spark: SparkSession, out: str) -> DataFrame:
    """The current daily volumes published by :func:`stream_daily_customer_volume`."""
    return _latest_totals(spark, out, 2**62)


def stream_payment_validation(
    spark: SparkSession,
    payments_path: str,
    accounts: DataFrame,
    stored: str,
    quarantine: str,
    checkpoint: str,
    trigger: Trigger = Trigger(),
) -> list[StreamingQuery]:
    """Validate arriving payments: quarantine bad rows, append each new payment once.

    Two queries share the source: one appends rejected rows with their
    reasons, the other appends accepted rows deduplicated by ``tx_id`` across
    micro-batches.  The file sink commits each micro-batch exactly once.
    """
    flagged, names = reason_flags(
        read_stream(spark, payments_path, "payments", trigger), "payments", {"account_id": accounts.select("account_id")}
    )
    cols = TABLES["payments"].fieldNames()
    judged = flagged.select(*cols, reasons_array(names).alias("reasons"))
    rejected = judged.where(F.size("reasons") > 0)
    accepted = judged.where(F.size("reasons") == 0).drop("reasons").dropDuplicates(["tx_id"])
    q1 = trigger.apply(
        rejected.writeStream.format("parquet").option("path", quarantine).option("checkpointLocation", f"{checkpoint}/quarantine")
    ).start()
    q2 = trigger.apply(
        accepted.writeStream.format("parquet").option("path", stored).option("checkpointLocation", f"{checkpoint}/stored")
    ).start()
    return _run([q1, q2], trigger)


def stream_untrusted_device_alerts(
    spark: SparkSession,
    payments_path: str,
    accounts: DataFrame,
    devices: DataFrame,
    out: str,
    checkpoint: str,
    trigger: Trigger = Trigger(),
) -> list[StreamingQuery]:
    """One alert per arriving pending transfer whose device its account's owner does not hold."""
    transfers = (
        read_stream(spark, payments_path, "payments", trigger)
        .where((F.col("status") == "pending") & F.col("target_id").isNotNull())
        .dropDuplicates(["tx_id"])
        .join(owners(accounts), "account_id", "left")
    )
    alerts = RU.with_trust(transfers, devices).where(~F.col("trusted")).select(
        "tx_id", "account_id", "device_id", "customer_id", "tx_time"
    )
    q = trigger.apply(
        alerts.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    ).start()
    return _run([q], trigger)


MATCH_SCHEMA = "tx_id long, answered boolean, auth_ok boolean, strong_method string"


#: The same result over complete tables.
AUTH_MATCHING_SQL = """
WITH t AS (SELECT DISTINCT tx_id, tx_time FROM payments WHERE status = 'pending' AND target_id IS NOT NULL),
a AS (SELECT DISTINCT tx_id, auth_ok, strong_method, responded_at FROM auth_responses)
SELECT t.tx_id, a.tx_id IS NOT NULL AS answered, coalesce(a.auth_ok, false) AS auth_ok,
       coalesce(a.strong_method, 'Biometric') AS strong_method
FROM t LEFT JOIN a ON a.tx_id = t.tx_id AND a.responded_at <= t.tx_time + INTERVAL 48 HOURS
"""


def stream_auth_matching(
    spark: SparkSession,
    payments_path: str,
    responses_path: str,
    out: str,
    checkpoint: str,
    window_hours: int = 48,
    trigger: Trigger = Trigger(),
) -> list[StreamingQuery]:
    """Match arriving pending transfers with answers given up to ``window_hours`` after them.

    An answer may also come before its transfer.  Rows match in any order of
    arrival, however late, so the join keeps both sides without a watermark;
    redelivered rows count once.  One query writes each match once, under
    ``answered``, the other each distinct transfer, under ``transfers``.
    :func:`finish_auth_matching` adds the unanswered ones when both streams end.
    """
    transfers = (
        read_stream(spark, payments_path, "payments", trigger)
        .where((F.col("status") == "pending") & F.col("target_id").isNotNull())
        .select("tx_id", "tx_time")
        .dropDuplicates(["tx_id"])
    )
    answers = (
        read_stream(spark, responses_path, "auth_responses", trigger)
        .select(F.col("tx_id").alias("a_tx_id"), "auth_ok", "strong_method", "responded_at")
        .dropDuplicates(["a_tx_id"])
    )
    in_time = F.col("responded_at") <= F.col("tx_time") + F.expr(f"INTERVAL {window_hours} HOURS")
    matched = transfers.join(answers, (F.col("tx_id") == F.col("a_tx_id")) & in_time).select(
        "tx_id", F.lit(True).alias("answered"), "auth_ok", "strong_method"
    )
    started = [
        trigger.apply(
            rows.writeStream.format("parquet").option("path", f"{out}/{name}").option("checkpointLocation", f"{checkpoint}/{name}")
        ).start()
        for name, rows in (("answered", matched), ("transfers", transfers.select("tx_id")))
    ]
    return _run(started, trigger)


def finish_auth_matching(spark: SparkSession, out: str) -> DataFrame:
    """The matching once both streams have ended: no answer can come for the transfers still waiting.

    Reads only what :func:`stream_auth_matching` wrote, not the source tables.
    """
    answered = spark.read.schema(MATCH_SCHEMA).parquet(f"{out}/answered")
    waiting = spark.read.schema("tx_id long").parquet(f"{out}/transfers").join(answered, "tx_id", "left_anti")
    return answered.unionByName(
        waiting.select(
            "tx_id", F.lit(False).alias("answered"), F.lit(False).alias("auth_ok"), F.lit(RU.STRONG_DEFAULT).alias("strong_method")
        )
    )


# Settlement as a stream.


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


VOLUME_SCHEMA = "customer_id long, day date, volume decimal(28,2)"


def _completed(spark: SparkSession, state_dir: str, before: int) -> list[int]:
    """Ids below ``before`` of micro-batches whose state was written completely, ascending."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(f"{state_dir}/balances")
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(base):
        return []
    done = []
    for st in fs.listStatus(base):
        name = st.getPath().getName()
        if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            b = int(name[len("batch="):])
            if b < before:
                done.append(b)
    return sorted(done)


def _read_batches(spark: SparkSession, folder: str, batches: list[int]) -> DataFrame:
    """The given ``batch=<id>`` parts of ``folder``, with their ``batch`` column."""
    return spark.read.option("basePath", folder).parquet(*[f"{folder}/batch={b}" for b in batches])


def _state_before(spark: SparkSession, state_dir: str, batch_id: int, initial: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Balances ``(account_id, customer_id, balance)`` and daily volumes before micro-batch ``batch_id``.

    The last complete snapshot (or the initial accounts), overlaid with the
    balance changes of the complete micro-batches after it and summed with
    their added volumes.  Snapshots are written every few micro-batches, so
    only a bounded number of small deltas is read.
    """
    done = _completed(spark, state_dir, batch_id)
    snaps = [b for b in done if _exists(spark, f"{state_dir}/snapshot_balances/batch={b}/_SUCCESS")]
    if snaps:
        last = snaps[-1]
        balances = spark.read.parquet(f"{state_dir}/snapshot_balances/batch={last}")
        volume = spark.read.parquet(f"{state_dir}/snapshot_volume/batch={last}")
        tail = [b for b in done if b > last]
    else:
        balances = initial.select("account_id", "customer_id", "balance")
        volume = spark.createDataFrame([], VOLUME_SCHEMA)
        tail = done
    if tail:
        latest = (
            _read_batches(spark, f"{state_dir}/balances", tail)
            .groupBy("account_id")
            .agg(F.max_by("closing_balance", "batch").alias("_latest"))
        )
        balances = balances.join(latest, "account_id", "left").select(
            "account_id", "customer_id", F.coalesce("_latest", "balance").alias("balance")
        )
        added = _read_batches(spark, f"{state_dir}/volume", tail).drop("batch")
        volume = _sum_volume(volume.unionByName(added))
    return balances, volume


def stream_settlement(
    spark: SparkSession,
    payments_path: str,
    accounts: DataFrame,
    devices: DataFrame,
    auth_responses: DataFrame,
    state_dir: str,
    checkpoint: str,
    policy: Policy = DEFAULT_POLICY,
    trigger: Trigger = Trigger(),
    snapshot_every: int = 50,
) -> list[StreamingQuery]:
    """Settle payments micro-batch by micro-batch, carrying balances and daily volumes.

    Each arriving ``tx_id`` is kept only on its first delivery (streaming
    deduplication).  Micro-batch ``n`` reads the state left by the complete
    micro-batches before it, settles its pending rows by the batch rules
    (late rows use their own date; nothing is dropped) and counts its
    arriving settled rows as history.  It writes its outcomes, the daily
    volume it added and, every ``snapshot_every`` micro-batches, a full
    snapshot of balances and volumes; last it writes the balances that
    changed, which marks the micro-batch complete.  Only changes are written
    per micro-batch, so the cost follows the micro-batch, not the table.
    """
    arriving = read_stream(spark, payments_path, "payments", trigger).dropDuplicates(["tx_id"])
    initial_state = S.account_state(accounts)

    def settle_micro_batch(batch: DataFrame, batch_id: int) -> None:
        def out(name: str) -> str:
            return f"{state_dir}/{name}/batch={batch_id}"

        if _exists(spark, out("balances") + "/_SUCCESS"):
            return
        state, volume = _state_before(spark, state_dir, batch_id, initial_state)
        rows = batch.persist()
        history = (
            rows.where(F.col("status") == "success")
            .join(state.select("account_id", "customer_id"), "account_id")
            .withColumn("day", utc_day("tx_time"))
        )
        history_volume = cut_lineage(RU.daily_volume(history))
        pending = rows.where(F.col("status") == "pending").select(
            "tx_id", "account_id", "device_id", "target_id", "amount", "tx_time"
        )
        touched = pending.select("account_id").union(pending.select("target_id")).distinct()
        s = S.settle_pending(
            pending,
            cut_lineage(state.join(touched, "account_id", "left_semi")),
            devices.join(pending, "device_id", "left_semi"),
            auth_responses.join(pending, "tx_id", "left_semi"),
            _sum_volume(volume.unionByName(history_volume)),
            policy,
        )
        s.outcomes.write.mode("overwrite").parquet(out("outcomes"))
        settled = s.outcomes.where((F.col("outcome") == "success") & F.col("customer_id").isNotNull())
        added = _sum_volume(history_volume.unionByName(RU.daily_volume(settled.select("customer_id", "day", "amount"))))
        added.write.mode("overwrite").parquet(out("volume"))
        if batch_id % snapshot_every == 0:
            now = state.join(s.balances.select("account_id", "closing_balance"), "account_id", "left").select(
                "account_id", "customer_id", F.coalesce("closing_balance", "balance").alias("balance")
            )
            now.write.mode("overwrite").parquet(out("snapshot_balances"))
            written = spark.read.schema(VOLUME_SCHEMA).parquet(out("volume"))
            _sum_volume(volume.unionByName(written)).write.mode("overwrite").parquet(out("snapshot_volume"))
        changed = s.balances.where(~F.col("closing_balance").eqNullSafe(F.col("opening_balance")))
        changed.select("account_id", "customer_id", "closing_balance").write.mode("overwrite").parquet(out("balances"))
        rows.unpersist()

    q = trigger.apply(arriving.writeStream.option("checkpointLocation", checkpoint).foreachBatch(settle_micro_batch)).start()
    return _run([q], trigger)


OUTCOME_SCHEMA = (
    "tx_id long, kind string, outcome string, status string, tier smallint, auth_type string, "
    "auth_success boolean, tag_severity smallint, tag_reason string"
)


def _sum_volume(volume: DataFrame) -> DataFrame:
    return volume.groupBy("customer_id", "day").agg(F.sum("volume").cast("decimal(28,2)").alias("volume"))


def settled_outcomes(spark: SparkSession, state_dir: str) -> DataFrame:
    """All outcomes written by complete micro-batches of :func:`stream_settlement`."""
    complete = _completed(spark, state_dir, 2**62)
    if not complete:
        return spark.createDataFrame([], OUTCOME_SCHEMA)
    return _read_batches(spark, f"{state_dir}/outcomes", complete).select(*S.OUTCOME_COLUMNS)


def settlement_balance_changes(spark: SparkSession, state_dir: str) -> DataFrame:
    """``(batch, account_id, customer_id, balance)``: each balance a complete micro-batch changed.

    Written by :func:`stream_settlement`, so operations can follow a busy
    account through the day micro-batch by micro-batch.
    """
    complete = _completed(spark, state_dir, 2**62)
    if not complete:
        return spark.createDataFrame([], "batch long, account_id long, customer_id long, balance decimal(18,2)")
    return _read_batches(spark, f"{state_dir}/balances", complete).select(
        F.col("batch").cast("bigint").alias("batch"), "account_id", "customer_id", F.col("closing_balance").alias("balance")
    )
