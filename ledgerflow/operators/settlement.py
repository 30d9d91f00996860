"""Settlement of pending payments against account balances.

Payments settle one at a time in ``(tx_time, tx_id)`` order.  A deposit
always succeeds (its credit is guarded like any balance change); a withdrawal
fails when funds are short; a transfer checks, in order, that its device
belongs to the source account's owner, that the source can pay, and that the
customer authenticated.  Only a transfer passing all three moves money, and
its credit can fund a later debit of another account.

Settling in order is inherently serial, so the batch is cut into parts that
do not depend on each other:

1. Every pending payment is joined once to its owner, target, device owner
   and authentication answer.
2. A *safe* account, whose opening balance covers every debit it could see,
   never refuses anything, so its payments have certain outcomes.  Only a
   transfer between two unsafe accounts can carry a refusal from one account
   to the next.
3. Accounts connected by such transfers are folded together in time order
   (:mod:`ledgerflow.operators.ledger`), so a chain of payments of any length
   settles in one pass.  All other accounts are folded on their own.

A set of connected accounts that is too large for one task is cut into
several cells.  Transfers between those cells are guessed funded, and a cell is
folded again whenever the outcome of a transfer that it receives has changed.  An
outcome depends only on earlier payments, so each round fixes at least the
earliest wrong guess and the only fixed point is the serial result.

Tiers and tags come last: the authentication result does not depend on the
tier, so tiers never change balances.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.components import connected_components
from ledgerflow.functions.expressions import cents, from_cents, kind, money, utc_day
from ledgerflow.functions.scan import sum_before
from ledgerflow.operators import ledger as L
from ledgerflow.operators.rules import STRONG_DEFAULT, crosses_band, daily_volume, tier_columns, with_answer, with_trust
from ledgerflow.policy import DEFAULT_POLICY, Policy
from ledgerflow.session import cut_lineage

UNTRUSTED_REASON = "Untrusted device"
HIGH_VALUE_REASON = "High value transaction"
DAILY_LIMIT_REASON = "Cumulative amount exceeds 20,000,000 VND"

#: Rounds of folding whose results are stored apart before they are merged.
FOLDS_APART = 16

OUTCOME_COLUMNS = [
    "tx_id",
    "kind",
    "outcome",
    "status",
    "tier",
    "auth_type",
    "auth_success",
    "tag_severity",
    "tag_reason",
]


@dataclass
class Settlement:
    """Result of one settlement run.

    ``outcomes`` has one row per pending payment with its outcome, tier,
    authentication and tag, plus ``account_id``, ``target_id``, ``amount``,
    ``tx_time``, ``day``, ``customer_id``, ``applied``, ``target_credited``,
    ``source_balance_after`` and ``target_balance_after``.  ``balances`` has
    ``(account_id, customer_id, opening_balance, closing_balance)`` for every
    account.  ``rounds`` counts how often connected accounts were folded.
    """

    outcomes: DataFrame
    balances: DataFrame
    rounds: int


def account_state(accounts: DataFrame) -> DataFrame:
    """``(account_id, customer_id, balance)`` once per account."""
    return accounts.select("account_id", "customer_id", "balance").dropDuplicates(["account_id"])


def stored_volume(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Successful volume per ``(customer_id, day)`` of the stored (settled) payments."""
    success = (
        payments.where(F.col("status") == "success")
        .select("tx_id", "account_id", "amount", "tx_time")
        .dropDuplicates(["tx_id"])
        .join(accounts.select("account_id", "customer_id").dropDuplicates(["account_id"]), "account_id")
        .withColumn("day", utc_day("tx_time"))
    )
    return daily_volume(success)


def pending_payments(payments: DataFrame) -> DataFrame:
    return (
        payments.where(F.col("status") == "pending")
        .select("tx_id", "account_id", "device_id", "target_id", "amount", "tx_time")
        .dropDuplicates(["tx_id"])
    )


def prepare(pending: DataFrame, state: DataFrame, devices: DataFrame, auth_responses: DataFrame) -> DataFrame:
    """Join each pending payment once to its owner, target, device owner and answer.

    Only transfers have a target, a device to check and an answer, so only they
    take part in those joins.
    """
    src = state.select("account_id", "customer_id", F.lit(True).alias("src_exists"))
    tgt = state.select(F.col("account_id").alias("target_id"), F.lit(True).alias("tgt_exists"))
    owned = pending.join(src, "account_id", "left")
    transfers = with_answer(owned.where(F.col("target_id").isNotNull()), auth_responses).drop("answered")
    transfers = with_trust(transfers.join(tgt, "target_id", "left"), devices)
    others = owned.where(F.col("target_id").isNull()).select(
        "*",
        F.lit(False).alias("tgt_exists"),
        F.lit(False).alias("auth_ok"),
        F.lit(STRONG_DEFAULT).alias("strong_method"),
        F.lit(False).alias("trusted"),
    )
    tx = transfers.unionByName(others)
    k = kind()
    return tx.select(
        "tx_id",
        "account_id",
        "target_id",
        "device_id",
        "amount",
        "tx_time",
        utc_day("tx_time").alias("day"),
        "customer_id",
        F.coalesce("src_exists", F.lit(False)).alias("src_exists"),
        F.coalesce("tgt_exists", F.lit(False)).alias("tgt_exists"),
        k.alias("kind"),
        (F.col("trusted") & (k == "transfer")).alias("trusted"),
        "auth_ok",
        "strong_method",
        cents("amount").alias("cents"),
    ).withColumn("candidate", (F.col("kind") == "transfer") & F.col("trusted") & F.col("auth_ok"))


def _source_entries(tx: DataFrame) -> DataFrame:
    """Entries on source accounts; none depends on the guess."""
    k = F.col("kind")
    role = (
        F.when(k != "transfer", L.APPLY).when(F.col("candidate"), L.DEBIT).otherwise(L.TEST)
    )
    amount = (
        F.when(k != "transfer", F.col("cents"))
        .when(F.col("trusted"), -F.col("cents"))
        .otherwise(F.lit(0))
    )
    return tx.where("src_exists").select(
        "account_id",
        "tx_time",
        "tx_id",
        F.lit(0).alias("seq"),
        role.cast("int").alias("role"),
        amount.cast("bigint").alias("amount"),
    )


def _target_probes(tx: DataFrame) -> DataFrame:
    """Zero checks on the targets of transfers that cannot move money (report the balance only)."""
    return tx.where((F.col("kind") == "transfer") & F.col("tgt_exists") & ~F.col("candidate")).select(
        F.col("target_id").alias("account_id"),
        "tx_time",
        "tx_id",
        F.lit(1).alias("seq"),
        F.lit(L.TEST).alias("role"),
        F.lit(0).cast("bigint").alias("amount"),
    )


def _credit_entries(cands: DataFrame) -> DataFrame:
    """Credits of candidates on their targets, as if all were funded."""
    return cands.select(
        F.col("target_id").alias("account_id"),
        "tx_time",
        "tx_id",
        F.lit(1).alias("seq"),
        F.lit(L.CREDIT).alias("role"),
        F.col("cents").alias("amount"),
    )


def _without_refused(entries: DataFrame, refused: DataFrame) -> DataFrame:
    """``entries`` with credits of 0 for the transfers (``tx_id``) that were refused."""
    no = refused.select("tx_id", F.lit(True).alias("_refused"))
    amount = F.when((F.col("role") == L.CREDIT) & F.col("_refused"), F.lit(0)).otherwise(F.col("amount"))
    return entries.join(no, "tx_id", "left").withColumn("amount", amount.cast("bigint")).drop("_refused")


def _cells(links: DataFrame, cell_accounts: int) -> DataFrame:
    """``(account_id, cell)`` of the accounts in ``links`` (a, b): connected accounts share a cell.

    A set of more than ``cell_accounts`` connected accounts gets several cells.
    """
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    placed = nodes.join(connected_components(links), "node", "left").select(
        F.col("node").alias("account_id"), F.coalesce("component", "node").alias("component")
    )
    sizes = placed.groupBy("component").agg(F.ceil(F.count("*") / cell_accounts).alias("parts"))
    part = F.pmod(F.xxhash64("account_id"), F.col("parts"))
    return placed.join(sizes, "component").select("account_id", F.xxhash64("component", part).alias("cell"))


def _newest(folds: list[DataFrame]) -> DataFrame:
    """The results of each account's last fold; every fold of an account has one closing row."""
    rows = reduce(DataFrame.unionByName, folds)
    last = rows.where(F.col("role") == L.CLOSE).groupBy("account_id").agg(F.max("round").alias("round"))
    return rows.join(last, ["account_id", "round"])


def _fold_connected(entries: DataFrame, openings: DataFrame, crossing: DataFrame) -> tuple[DataFrame, int]:
    """Fold cells of connected accounts until the transfers between cells agree.

    ``crossing`` has these transfers (tx_id, cell_a, cell_b).  All of them are
    guessed funded at first.  After that only cells are folded again that
    receive a transfer whose outcome changed: the others would come out the same.
    """

    def refusals(results: DataFrame) -> DataFrame:
        debits = results.where((F.col("role") == L.DEBIT) & ~F.col("applied")).select("tx_id")
        return crossing.join(debits, "tx_id", "left_semi")

    results = cut_lineage(L.fold_cells(entries, openings))
    refused = cut_lineage(refusals(results))
    if refused.isEmpty():
        return results, 1
    entries, openings = cut_lineage(entries), cut_lineage(openings)
    folds, rounds = [results.withColumn("round", F.lit(1))], 1
    stale = cut_lineage(refused.select(F.col("cell_b").alias("cell")).distinct())
    while not stale.isEmpty():
        rounds += 1
        inputs = _without_refused(entries.join(stale, "cell", "left_semi"), refused)
        results = cut_lineage(L.fold_cells(inputs, openings.join(stale, "cell", "left_semi")))
        folds.append(results.withColumn("round", F.lit(rounds)))
        if len(folds) > FOLDS_APART:
            folds = [cut_lineage(_newest(folds))]
        kept = refused.join(stale.withColumnRenamed("cell", "cell_a"), "cell_a", "left_anti")
        now = cut_lineage(kept.unionByName(refusals(results)))
        changed = now.select("tx_id", "cell_b", F.lit(1).alias("n")).unionByName(refused.select("tx_id", "cell_b", F.lit(-1).alias("n")))
        changed = changed.groupBy("tx_id", "cell_b").agg(F.sum("n").alias("n")).where("n != 0")
        refused, stale = now, cut_lineage(changed.select(F.col("cell_b").alias("cell")).distinct())
    return _newest(folds).drop("round"), rounds


def _balances(tx: DataFrame, state: DataFrame, policy: Policy) -> tuple[DataFrame, int]:
    """What every entry did to its account, each account's closing balance, and the rounds needed."""
    openings = state.select("account_id", cents("balance").alias("opening"))
    cands = tx.where(F.col("candidate") & F.col("tgt_exists"))
    entries = cut_lineage(_source_entries(tx).unionByName(_target_probes(tx)).unionByName(_credit_entries(cands)))
    safety = L.safe_accounts(entries, openings).persist()
    safe = safety.where("safe").select("account_id")
    unsafe = safety.where(~F.col("safe")).select("account_id")

    between = cands.join(unsafe, "account_id", "left_semi").join(
        unsafe.withColumnRenamed("account_id", "target_id"), "target_id", "left_semi"
    )
    links = cut_lineage(between.select("tx_id", F.col("account_id").alias("a"), F.col("target_id").alias("b")))
    cells = cut_lineage(_cells(links, policy.cell_accounts))
    ends = links.join(cells.toDF("a", "cell_a"), "a").join(cells.toDF("b", "cell_b"), "b")
    crossing = cut_lineage(ends.where("cell_a != cell_b").select("tx_id", "cell_a", "cell_b"))
    connected, rounds = _fold_connected(entries.join(cells, "account_id"), openings.join(cells, "account_id"), crossing)

    # All credits of the other unsafe accounts come from safe ones, so they are certain.
    single = unsafe.join(cells, "account_id", "left_anti")
    alone = L.fold(entries.join(single, "account_id", "left_semi"), openings.join(single, "account_id", "left_semi"))
    folded = cut_lineage(connected.unionByName(alone))

    refused = folded.where((F.col("role") == L.DEBIT) & ~F.col("applied"))
    certain = _without_refused(entries.join(safe, "account_id", "left_semi"), refused)
    results = cut_lineage(folded.unionByName(L.running_balances(certain, openings.join(safe, "account_id", "left_semi"))))
    safety.unpersist()
    return results, rounds


def _outcomes(tx: DataFrame, results: DataFrame) -> DataFrame:
    """Per-payment outcome and balances from the fold results."""
    per_tx = (
        results.where(F.col("role") != L.CLOSE)
        .groupBy("tx_id")
        .agg(
            F.max(F.when(F.col("seq") == 0, F.col("applied"))).alias("src_applied"),
            F.max(F.when(F.col("seq") == 0, F.col("balance"))).alias("src_balance"),
            F.max(F.when(F.col("seq") == 1, F.col("applied"))).alias("tgt_applied"),
            F.max(F.when(F.col("seq") == 1, F.col("balance"))).alias("tgt_balance"),
        )
    )
    t = tx.join(per_tx, "tx_id", "left")
    k = F.col("kind")
    funded = F.coalesce(F.col("src_applied"), F.lit(False))
    outcome = (
        F.when(k == "deposit", F.lit("success"))
        .when(k == "withdrawal", F.when(funded, F.lit("success")).otherwise(F.lit("insufficient")))
        .when(~F.col("trusted"), F.lit("untrusted"))
        .when(~funded, F.lit("insufficient"))
        .when(~F.col("auth_ok"), F.lit("auth_failed"))
        .otherwise(F.lit("success"))
    )
    self_transfer = F.col("target_id") == F.col("account_id")
    src_after = F.when(self_transfer & (k == "transfer"), F.col("tgt_balance")).otherwise(F.col("src_balance"))
    return t.withColumn("outcome", outcome).select(
        "*",
        F.when(F.col("outcome") == "success", "success").otherwise("failed").alias("status"),
        F.when(k == "deposit", funded).alias("applied"),
        ((F.col("outcome") == "success") & (k == "transfer") & F.coalesce("tgt_applied", F.lit(False))).alias(
            "target_credited"
        ),
        from_cents(src_after).alias("source_balance_after"),
        from_cents("tgt_balance").alias("target_balance_after"),
    ).drop("src_applied", "src_balance", "tgt_applied", "tgt_balance")


def _with_tiers(out: DataFrame, volume: DataFrame, policy: Policy, as_of_date: date | None) -> DataFrame:
    """Tier, authentication type and tag of each payment.

    ``prior`` is the owner's successful volume that day before the payment:
    the stored volume plus earlier payments of this run that succeeded, from
    any of the owner's accounts.
    """
    # Whole rows take part in the sum, so no join has to bring its result back to them.
    # Payments without an owner or a day add nothing to the group that they fall into.
    placed = F.col("customer_id").isNotNull() & F.col("day").isNotNull()
    value = F.when(placed & (F.col("outcome") == "success"), F.abs("amount")).otherwise(F.lit(0)).cast("decimal(28,2)")
    running = sum_before(
        out.withColumn("_owner", F.coalesce("customer_id", F.lit(0).cast("bigint"))).withColumn(
            "_on", F.coalesce("day", F.lit(date(1970, 1, 1)))
        ),
        group=["_owner", "_on"],
        order=["tx_time", "tx_id"],
        value=value,
        out="_run",
    ).join(volume, ["customer_id", "day"], "left")
    prior = (F.coalesce("volume", F.lit(0).cast("decimal(28,2)")) + F.col("_run")).cast("decimal(28,2)")
    t = running.select(*out.columns, F.when(placed, prior).alias("prior"))
    reached = (F.col("kind") == "transfer") & F.col("outcome").isin("success", "auth_failed")
    tier, auth_type = tier_columns(policy)
    if as_of_date is not None:
        high = F.col("amount") > money(policy.high_value)
        same_day = F.col("day") == F.lit(as_of_date)
        over = (F.col("prior") + F.col("amount")) > money(policy.daily_limit)
        tier = F.when(high, 2).when(same_day & over, 3).otherwise(1).cast("smallint")
        auth_type = (
            F.when(high, F.col("strong_method"))
            .when(same_day & over & crosses_band(policy=policy), F.lit("Biometric"))
            .when(same_day & over, F.lit("OTP"))
            .otherwise(F.lit("PIN"))
        )
    t = t.select(
        "*",
        F.when(reached, tier).cast("smallint").alias("tier"),
        F.when(reached, auth_type).alias("auth_type"),
        F.when(reached, F.col("outcome") == "success").alias("auth_success"),
    )
    failed_auth = F.col("outcome") == "auth_failed"
    severity = (
        F.when(F.col("outcome") == "untrusted", 4)
        .when(failed_auth & (F.col("tier") == 2), 2)
        .when(failed_auth & (F.col("tier") == 3), 3)
    )
    reason = (
        F.when(F.col("outcome") == "untrusted", F.lit(UNTRUSTED_REASON))
        .when(failed_auth & (F.col("tier") == 2), F.lit(HIGH_VALUE_REASON))
        .when(failed_auth & (F.col("tier") == 3), F.lit(DAILY_LIMIT_REASON))
    )
    return t.withColumn("tag_severity", severity.cast("smallint")).withColumn("tag_reason", reason)


def _closing(state: DataFrame, results: DataFrame) -> DataFrame:
    close = results.where(F.col("role") == L.CLOSE).select("account_id", F.col("balance").alias("_close"))
    return state.join(close, "account_id", "left").select(
        "account_id",
        "customer_id",
        F.col("balance").alias("opening_balance"),
        F.coalesce(from_cents("_close"), F.col("balance")).alias("closing_balance"),
    )


def settle(
    payments: DataFrame,
    accounts: DataFrame,
    devices: DataFrame,
    auth_responses: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    as_of_date: date | None = None,
) -> Settlement:
    """Settle every pending payment of ``payments`` against ``accounts``.

    Stored successful payments count toward the daily volume of their day.
    With ``as_of_date``, the daily rule reads only that date's volume and
    transfers of other dates get tier 1, as the source system's original
    rule did.
    """
    state = account_state(accounts).persist()
    volume = stored_volume(payments, accounts).persist()
    try:
        # Outcomes and balances come back checkpointed, so nothing reads these afterwards.
        return settle_pending(pending_payments(payments), state, devices, auth_responses, volume, policy, as_of_date)
    finally:
        state.unpersist()
        volume.unpersist()


def settle_pending(
    pending: DataFrame,
    state: DataFrame,
    devices: DataFrame,
    auth_responses: DataFrame,
    volume: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    as_of_date: date | None = None,
) -> Settlement:
    """Settle distinct pending rows from an account ``state`` and a daily ``volume`` table.

    ``state`` is ``(account_id, customer_id, balance)``; ``volume`` is
    ``(customer_id, day, volume)`` of payments already successful.
    """
    tx = cut_lineage(prepare(pending, state, devices, auth_responses))
    results, rounds = _balances(tx, state, policy)
    out = _with_tiers(_outcomes(tx, results), volume, policy, as_of_date)
    return Settlement(cut_lineage(out), cut_lineage(_closing(state, results)), rounds)


# Views of one settlement run.


def settle_batch_view(s: Settlement) -> DataFrame:
    return s.outcomes.select(*OUTCOME_COLUMNS)


def settle_deposits_view(s: Settlement) -> DataFrame:
    return s.outcomes.where(F.col("kind") == "deposit").select(
        "tx_id", "account_id", "status", F.col("applied"), F.col("source_balance_after").alias("balance_after")
    )


def settle_withdrawals_view(s: Settlement) -> DataFrame:
    return s.outcomes.where(F.col("kind") == "withdrawal").select(
        "tx_id", "account_id", "outcome", "status", F.col("source_balance_after").alias("balance_after")
    )


def settle_transfers_view(s: Settlement) -> DataFrame:
    return s.outcomes.where(F.col("kind") == "transfer").select(
        "tx_id", "outcome", "status", "target_credited", "source_balance_after", "target_balance_after"
    )


def closing_balances_view(s: Settlement) -> DataFrame:
    return s.balances.select("account_id", "opening_balance", "closing_balance")


def vanished_transfer_credits(s: Settlement) -> DataFrame:
    """Successful transfers whose money left the source but reached no account."""
    o = s.outcomes.where(
        (F.col("kind") == "transfer") & (F.col("outcome") == "success") & ~F.col("target_credited")
    )
    return o.select(
        "tx_id",
        "target_id",
        "amount",
        F.when(~F.col("tgt_exists"), F.lit("unknown_target")).otherwise(F.lit("credit_refused")).alias("reason"),
    )


def settlement_ledger(s: Settlement) -> DataFrame:
    """Every guarded balance entry of a run, to audit why a payment was or was not applied.

    One row per entry on an existing account: a deposit or withdrawal on its
    account, the debit of a transfer that passed the device check (applied
    only when the transfer succeeded), and the credit of a successful
    transfer on its target.  ``amount`` is signed as the entry moves money;
    ``balance_after`` is the account's balance once the payment settled.
    """
    o = s.outcomes
    k = F.col("kind")
    success = F.col("outcome") == "success"
    source = o.where(F.col("src_exists") & ((k != "transfer") | F.col("trusted"))).select(
        "account_id",
        "tx_id",
        F.when(k == "transfer", F.lit("debit")).otherwise(k).alias("entry"),
        F.when(k == "transfer", -F.col("amount")).otherwise(F.col("amount")).cast("decimal(18,2)").alias("amount"),
        F.when(k == "deposit", F.col("applied")).otherwise(success).alias("applied"),
        F.col("source_balance_after").alias("balance_after"),
        "outcome",
    )
    credit = o.where((k == "transfer") & success & F.col("tgt_exists")).select(
        F.col("target_id").alias("account_id"),
        "tx_id",
        F.lit("credit").alias("entry"),
        F.col("amount").cast("decimal(18,2)").alias("amount"),
        F.col("target_credited").alias("applied"),
        F.col("target_balance_after").alias("balance_after"),
        "outcome",
    )
    return source.unionByName(credit)


def auth_tier_counts(s: Settlement) -> DataFrame:
    """Transfers reaching authentication by tier and type, with failures and amounts."""
    return (
        s.outcomes.where(F.col("tier").isNotNull())
        .groupBy("tier", "auth_type")
        .agg(
            F.count(F.lit(1)).alias("transfers"),
            F.count_if(F.col("outcome") == "auth_failed").alias("failed"),
            F.sum("amount").cast("decimal(28,2)").alias("amount_sum"),
        )
    )


TOTAL_METRICS = (
    "deposit_success",
    "withdrawal_success",
    "withdrawal_insufficient",
    "transfer_success",
    "transfer_untrusted",
    "transfer_insufficient",
    "transfer_auth_failed",
    "tier1_PIN",
    "tier2_Biometric",
    "tier2_OTP",
    "tier3_Biometric",
    "tier3_OTP",
    "tags_severity_2",
    "tags_severity_3",
    "tags_severity_4",
    "opening_balance_sum",
    "closing_balance_sum",
)


def settlement_totals(s: Settlement) -> DataFrame:
    """Headline totals: outcomes by kind, tiers and types, tags and balance sums; one row per metric."""
    o = s.outcomes
    k, oc = F.col("kind"), F.col("outcome")

    def n(cond):
        return F.count_if(cond).cast("decimal(38,2)")

    counts = o.agg(
        n((k == "deposit") & (oc == "success")).alias("deposit_success"),
        n((k == "withdrawal") & (oc == "success")).alias("withdrawal_success"),
        n((k == "withdrawal") & (oc == "insufficient")).alias("withdrawal_insufficient"),
        n((k == "transfer") & (oc == "success")).alias("transfer_success"),
        n((k == "transfer") & (oc == "untrusted")).alias("transfer_untrusted"),
        n((k == "transfer") & (oc == "insufficient")).alias("transfer_insufficient"),
        n((k == "transfer") & (oc == "auth_failed")).alias("transfer_auth_failed"),
        n((F.col("tier") == 1) & (F.col("auth_type") == "PIN")).alias("tier1_PIN"),
        n((F.col("tier") == 2) & (F.col("auth_type") == "Biometric")).alias("tier2_Biometric"),
        n((F.col("tier") == 2) & (F.col("auth_type") == "OTP")).alias("tier2_OTP"),
        n((F.col("tier") == 3) & (F.col("auth_type") == "Biometric")).alias("tier3_Biometric"),
        n((F.col("tier") == 3) & (F.col("auth_type") == "OTP")).alias("tier3_OTP"),
        n(F.col("tag_severity") == 2).alias("tags_severity_2"),
        n(F.col("tag_severity") == 3).alias("tags_severity_3"),
        n(F.col("tag_severity") == 4).alias("tags_severity_4"),
    )
    sums = s.balances.agg(
        F.coalesce(F.sum("opening_balance"), F.lit(0)).cast("decimal(38,2)").alias("opening_balance_sum"),
        F.coalesce(F.sum("closing_balance"), F.lit(0)).cast("decimal(38,2)").alias("closing_balance_sum"),
    )
    def unpivot(df: DataFrame, names) -> DataFrame:
        rows = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in names])
        return df.select(F.explode(rows).alias("r")).select("r.metric", "r.value")

    return unpivot(counts, TOTAL_METRICS[:-2]).unionByName(unpivot(sums, TOTAL_METRICS[-2:]))


def guarded_balance(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each account's pending deposits and withdrawals applied in time order, never below zero.

    Transfers are ignored.  One row per account that has such entries, with
    its opening and closing balance and how many entries applied or were
    skipped.
    """
    state = account_state(accounts)
    openings = state.select("account_id", cents("balance").alias("opening"))
    entries = (
        pending_payments(payments)
        .where(F.col("target_id").isNull())
        .select(
            "account_id",
            "tx_time",
            "tx_id",
            F.lit(0).alias("seq"),
            F.lit(L.APPLY).alias("role"),
            cents("amount").alias("amount"),
        )
    )
    res = L.guarded_ledger(entries, openings)
    per = res.groupBy("account_id").agg(
        F.count_if((F.col("role") == L.APPLY) & F.col("applied")).alias("applied"),
        F.count_if((F.col("role") == L.APPLY) & ~F.col("applied")).alias("skipped"),
        F.max(F.when(F.col("role") == L.CLOSE, F.col("balance"))).alias("_close"),
    )
    return per.join(state, "account_id").select(
        "account_id",
        F.col("balance").alias("opening_balance"),
        from_cents("_close").alias("closing_balance"),
        F.col("applied").cast("bigint").alias("applied"),
        F.col("skipped").cast("bigint").alias("skipped"),
    )
