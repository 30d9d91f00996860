"""Guarded per-account ledgers: apply signed amounts in order, never below zero.

An entry changes an account's balance only if the result is zero or more;
otherwise it is skipped and the balance stays.  Because a refused debit
leaves the balance alone, the balance is not a running sum and each account
must be folded in order.

Three paths keep this parallel at scale:

* A *safe* account, whose opening balance covers the sum of every negative
  entry it could receive, never refuses anything.  Its balances are an
  ordinary running sum, computed over range slices of the entry order so
  that one very busy account (a company paying salaries) is spread over many
  tasks.
* Every other account is folded in ``(tx_time, tx_id, seq)`` order by
  ``mapInPandas`` over partitions clustered by ``account_id``.  The fold keeps
  only the current balance, so an account of any length streams through one
  task in Arrow batches without being held in memory.  Each Arrow batch is
  folded with array operations (a cumulative sum per account, recomputed
  once per refused entry); only accounts with many refusals in one batch
  fall back to a row loop.
* Accounts whose transfers may depend on each other share a *cell* and are
  folded together in time order, so that a transfer's credit follows its debit.

Amounts are exact integer hundredths (bigint) inside the ledger.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.joins import join_spread
from ledgerflow.functions.scan import sum_before
from ledgerflow.session import cut_lineage

# Entry roles.
OPEN = 0  # opening balance of the account (amount = balance)
APPLY = 1  # deposit or withdrawal: applied when the result stays >= 0
TEST = 2  # funds check only: passes when balance + amount >= 0, never changes the balance
DEBIT = 3  # debit of a transfer that may move money; applied like APPLY
CREDIT = 4  # credit of a transfer into its target; applied like APPLY
CLOSE = 5  # emitted by the fold: the account's closing balance

ENTRY_COLUMNS = ["account_id", "tx_time", "tx_id", "seq", "role", "amount"]
RESULT_SCHEMA = "account_id long, tx_id long, seq int, role int, applied boolean, balance long"

# The fold runs in Python workers; ship this module's code with the task so
# executors need only pandas, not an installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# Passes of the array fold before the accounts still unresolved go to the row loop.
VECTOR_PASSES = 8


def _fold_rows(accounts, roles, amounts, carry_account, carry_balance):
    """Exact fold of one sorted batch, row by row: ``(applied, balance after)`` per row."""
    n = len(accounts)
    applied = np.ones(n, dtype=bool)
    after = np.zeros(n, dtype=np.int64)
    account, balance = carry_account, carry_balance
    for i in range(n):
        a = accounts[i]
        if a != account:
            account, balance = a, 0
        role, x = roles[i], amounts[i]
        if role == OPEN:
            balance = x
        elif role == TEST:
            applied[i] = balance + x >= 0
        else:
            nb = balance + x
            if nb >= 0:
                balance = nb
            else:
                applied[i] = False
        after[i] = balance
    return applied, after


def _fold_batch(accounts: np.ndarray, roles: np.ndarray, amounts: np.ndarray, carry_account, carry_balance):
    """Fold one sorted batch with array operations: ``(applied, balance after)`` per row.

    Balances before each row are a cumulative sum per account.  A pass finds,
    in every account, the first entry the guard refuses; that entry is set to
    move nothing and the sums are recomputed.  Entries before an account's
    first refusal are final after one pass, so an account with ``r``
    refusals needs ``r + 1`` passes.  Accounts still unresolved after
    ``VECTOR_PASSES`` passes are folded by the exact row loop.
    """
    n = len(accounts)
    starts = np.empty(n, dtype=bool)
    starts[0] = True
    starts[1:] = accounts[1:] != accounts[:-1]
    seg = np.cumsum(starts) - 1
    first_row = np.flatnonzero(starts)
    base = np.zeros(len(first_row), dtype=np.int64)
    carried = carry_account is not None and accounts[0] == carry_account
    if carried:
        base[0] = carry_balance
    test = roles == TEST
    guarded = (roles != OPEN) & ~test
    moved = np.where(test, 0, amounts).astype(np.int64)
    refused = np.zeros(n, dtype=bool)
    for attempt in range(VECTOR_PASSES + 1):
        before_all = np.cumsum(moved) - moved
        before = base[seg] + before_all - before_all[first_row][seg]
        ok = before + amounts >= 0
        bad = np.flatnonzero(guarded & ~ok & ~refused)
        if len(bad) == 0 or attempt == VECTOR_PASSES:
            break
        bad_seg = seg[bad]
        first_bad = bad[np.r_[True, bad_seg[1:] != bad_seg[:-1]]]
        refused[first_bad] = True
        moved[first_bad] = 0
    applied = np.where(test, ok, ~refused)
    after = before + moved
    if len(bad):
        rows = np.isin(seg, np.unique(seg[bad]))
        carry = (carry_account, carry_balance) if carried and rows[0] else (None, 0)
        a, b = _fold_rows(accounts[rows].tolist(), roles[rows].tolist(), amounts[rows].tolist(), *carry)
        applied[rows] = a
        after[rows] = b
    return applied, after


def _fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fold sorted entries of whole accounts, carrying the balance across batches."""
    account = None
    balance = 0
    for pdf in batches:
        if len(pdf) == 0:
            continue
        accounts = pdf["account_id"].to_numpy(dtype=np.int64)
        roles = pdf["role"].to_numpy(dtype=np.int64)
        amounts = pdf["amount"].to_numpy(dtype=np.int64)
        applied, after = _fold_batch(accounts, roles, amounts, account, balance)
        # Accounts that end inside this batch: each one before a change of account.
        ends = np.flatnonzero(accounts[1:] != accounts[:-1])
        closed_accounts = accounts[ends].tolist()
        closed_balances = after[ends].tolist()
        if account is not None and accounts[0] != account:
            closed_accounts.insert(0, account)
            closed_balances.insert(0, balance)
        account, balance = int(accounts[-1]), int(after[-1])
        out = pd.DataFrame(
            {
                "account_id": pdf["account_id"],
                "tx_id": pdf["tx_id"],
                "seq": pdf["seq"],
                "role": pdf["role"],
                "applied": applied,
                "balance": after,
            }
        )
        yield out[out["role"] != OPEN]
        if closed_accounts:
            yield _closing_rows(closed_accounts, closed_balances)
    if account is not None:
        yield _closing_rows([account], [balance])


def _closing_rows(accounts: list[int], balances: list[int]) -> pd.DataFrame:
    k = len(accounts)
    return pd.DataFrame(
        {
            "account_id": pd.Series(accounts, dtype="int64"),
            "tx_id": pd.Series([0] * k, dtype="int64"),
            "seq": pd.Series([-1] * k, dtype="int32"),
            "role": pd.Series([CLOSE] * k, dtype="int32"),
            "applied": [True] * k,
            "balance": pd.Series(balances, dtype="int64"),
        }
    )


def opening_entries(openings: DataFrame, *more: str) -> DataFrame:
    """OPEN rows from ``(account_id, opening)`` with the opening in hundredths, and ``more`` columns."""
    return openings.select(
        "account_id",
        F.lit(None).cast("timestamp").alias("tx_time"),
        F.lit(0).cast("bigint").alias("tx_id"),
        F.lit(-1).cast("int").alias("seq"),
        F.lit(OPEN).cast("int").alias("role"),
        F.col("opening").cast("bigint").alias("amount"),
        *more,
    )


def fold(entries: DataFrame, openings: DataFrame) -> DataFrame:
    """Fold every account of ``entries`` from its opening balance.

    Returns one result row per entry (``applied`` and the ``balance`` right
    after it) and one CLOSE row per account.  ``openings`` must cover every
    account of ``entries``.
    """
    rows = entries.select(*ENTRY_COLUMNS).unionByName(opening_entries(openings))
    return (
        rows.repartition("account_id")
        .sortWithinPartitions("account_id", F.asc_nulls_first("tx_time"), "tx_id", "seq")
        .select("account_id", "tx_id", "seq", "role", "amount")
        .mapInPandas(_fold, RESULT_SCHEMA)
    )


def _fold_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fold sorted entries of whole cells, keeping one balance for each account of the current cell."""
    cell, balances = None, {}
    debit, funded = None, True  # the last transfer debited in this cell, and whether it was applied
    for pdf in batches:
        rows = []
        for own, account, tx, seq, role, x in zip(*(pdf[c].tolist() for c in ("cell", "account_id", "tx_id", "seq", "role", "amount"))):
            if own != cell:
                rows += [(a, 0, -1, CLOSE, True, b) for a, b in balances.items()]
                cell, balances, debit = own, {}, None
            if role == OPEN:
                balances[account] = x
                continue
            if role == CREDIT and tx == debit and not funded:
                x = 0
            applied = balances[account] + x >= 0
            if applied and role != TEST:
                balances[account] += x
            if role == DEBIT:
                debit, funded = tx, applied
            rows.append((account, tx, seq, role, applied, balances[account]))
        yield _result_rows(rows)
    yield _result_rows([(a, 0, -1, CLOSE, True, b) for a, b in balances.items()])


def _result_rows(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["account_id", "tx_id", "seq", "role", "applied", "balance"])


def fold_cells(entries: DataFrame, openings: DataFrame) -> DataFrame:
    """Fold the accounts of each ``cell`` together; both inputs carry that column.

    Same output as :func:`fold`.  A credit whose debit is in the same cell moves
    money only if the debit did; any other credit moves its own amount.
    """
    rows = entries.select(*ENTRY_COLUMNS, "cell").unionByName(opening_entries(openings, "cell"))
    return (
        rows.repartition("cell")
        .sortWithinPartitions("cell", F.col("role") != OPEN, "tx_time", "tx_id", "seq")
        .select("cell", "account_id", "tx_id", "seq", "role", "amount")
        .mapInPandas(_fold_cells, RESULT_SCHEMA)
    )


def safe_accounts(potential: DataFrame, openings: DataFrame) -> DataFrame:
    """``(account_id, safe)`` for accounts of ``potential`` entries.

    An account is safe when its opening balance plus every negative amount it
    might see is still >= 0: then, by induction over its entries, no entry is
    ever refused and every funds check passes.
    """
    neg = potential.groupBy("account_id").agg(F.sum(F.least(F.col("amount"), F.lit(0))).alias("_neg"))
    return neg.join(openings, "account_id").select(
        "account_id", ((F.col("opening") + F.col("_neg")) >= 0).alias("safe")
    )


def running_balances(entries: DataFrame, openings: DataFrame) -> DataFrame:
    """Results for safe accounts, where every entry applies: opening plus a running sum.

    Same output as :func:`fold`.  TEST entries move nothing and always pass.
    ``openings`` has one row for each account of ``entries``; it is the first
    amount of the sum, so no join brings a busy account's entries together.  A
    last entry of 0 for each account reads its closing balance from the same sum.
    """
    opened = opening_entries(openings)
    closed = opened.withColumn("role", F.lit(CLOSE)).withColumn("amount", F.lit(0).cast("bigint"))
    rows = entries.select(*ENTRY_COLUMNS).unionByName(opened).unionByName(closed)
    eff = F.when(F.col("role") == TEST, F.lit(0)).otherwise(F.col("amount")).cast("bigint")
    phase = F.when(F.col("role") == OPEN, 0).when(F.col("role") == CLOSE, 2).otherwise(1)
    e = rows.withColumn("_eff", eff).withColumn("_phase", phase)
    before = sum_before(
        e,
        group=["account_id"],
        order=["_phase", "tx_time", "tx_id", "seq"],
        value=F.col("_eff"),
        out="_before",
    )
    return before.where(F.col("role") != OPEN).select(
        "account_id",
        "tx_id",
        F.col("seq").cast("int").alias("seq"),
        F.col("role").cast("int").alias("role"),
        F.lit(True).alias("applied"),
        (F.col("_before") + F.col("_eff")).cast("bigint").alias("balance"),
    )


def guarded_ledger(entries: DataFrame, openings: DataFrame) -> DataFrame:
    """Results of all accounts that have both entries and an opening: safe ones by running sum, the rest folded.

    Entries are stored once, then once more with their account's verdict, so
    that neither path repeats the steps that lead to them.
    """
    entries = cut_lineage(entries.select(*ENTRY_COLUMNS))
    safety = cut_lineage(safe_accounts(entries, openings).join(openings, "account_id"))
    tagged = cut_lineage(join_spread(entries, safety.select("account_id", "safe"), "account_id", by="tx_id", how="inner"))
    safe = running_balances(tagged.where("safe").drop("safe"), safety.where("safe").drop("safe"))
    folded = fold(tagged.where(~F.col("safe")).drop("safe"), safety.where(~F.col("safe")).drop("safe"))
    return safe.unionByName(folded)
