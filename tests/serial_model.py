"""A plain-Python, one-payment-at-a-time model of the settlement rules.

Used only as a brute-force oracle: it walks the pending payments in
``(tx_time, tx_id)`` order exactly as the rules are written.
"""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

HIGH = Decimal("10000000")
LIMIT = Decimal("20000000")
BAND = Decimal("10000000")


def _band(x: Decimal) -> int:
    q = abs(x) // BAND
    return int(q) if x >= 0 else -int(q)


def utc_day(ts):
    return ts.astimezone(__import__("datetime").timezone.utc).date() if ts.tzinfo else ts.date()


def settle_serial(payments, accounts, devices, answers, as_of_date=None):
    """Settle pending rows; inputs are lists of dicts as stored (repeats allowed).

    Returns (outcomes by tx_id, opening balances, closing balances).
    """
    acc = {}
    for a in accounts:
        acc.setdefault(a["account_id"], a)
    owner = {k: v["customer_id"] for k, v in acc.items()}
    bal = {k: v["balance"] for k, v in acc.items()}
    opening = dict(bal)
    dev = {}
    for d in devices:
        dev.setdefault(d["device_id"], d["customer_id"])
    ans = {}
    for r in answers:
        ans.setdefault(r["tx_id"], r)
    pays = {}
    for p in payments:
        pays.setdefault(p["tx_id"], p)
    volume = defaultdict(Decimal)
    for p in pays.values():
        if p["status"] == "success" and p["account_id"] in owner:
            volume[(owner[p["account_id"]], utc_day(p["tx_time"]))] += abs(p["amount"])
    pending = sorted((p for p in pays.values() if p["status"] == "pending"), key=lambda p: (p["tx_time"], p["tx_id"]))

    def change(account, amount):
        if account not in bal:
            return False
        nb = bal[account] + amount
        if nb >= 0:
            bal[account] = nb
            return True
        return False

    out = {}
    for p in pending:
        tx, a, amt = p["tx_id"], p["account_id"], p["amount"]
        row = dict(kind=None, outcome=None, tier=None, auth_type=None, auth_success=None,
                   tag_severity=None, tag_reason=None, applied=None, target_credited=False)
        cust = owner.get(a)
        day = utc_day(p["tx_time"])
        if p["target_id"] is not None:
            row["kind"] = "transfer"
            trusted = p["device_id"] is not None and cust is not None and dev.get(p["device_id"]) == cust
            if not trusted:
                row["outcome"] = "untrusted"
                row["tag_severity"], row["tag_reason"] = 4, "Untrusted device"
            elif bal[a] - amt < 0:
                row["outcome"] = "insufficient"
            else:
                r = ans.get(tx)
                ok = bool(r["auth_ok"]) if r else False
                strong = r["strong_method"] if r else "Biometric"
                prior = volume[(cust, day)]
                if amt > HIGH:
                    tier, at = 2, strong
                elif (as_of_date is None or day == as_of_date) and prior + amt > LIMIT:
                    tier, at = 3, ("Biometric" if _band(prior + amt) > _band(prior) else "OTP")
                else:
                    tier, at = 1, "PIN"
                row["tier"], row["auth_type"], row["auth_success"] = tier, at, ok
                if not ok:
                    row["outcome"] = "auth_failed"
                    if tier == 2:
                        row["tag_severity"], row["tag_reason"] = 2, "High value transaction"
                    elif tier == 3:
                        row["tag_severity"], row["tag_reason"] = 3, "Cumulative amount exceeds 20,000,000 VND"
                else:
                    change(a, -amt)
                    row["target_credited"] = change(p["target_id"], amt)
                    row["outcome"] = "success"
            row["source_balance_after"] = bal.get(a)
            row["target_balance_after"] = bal.get(p["target_id"])
        elif amt < 0:
            row["kind"] = "withdrawal"
            row["outcome"] = "success" if change(a, amt) else "insufficient"
            row["source_balance_after"] = bal.get(a)
        else:
            row["kind"] = "deposit"
            row["applied"] = change(a, amt)
            row["outcome"] = "success"
            row["source_balance_after"] = bal.get(a)
        row["status"] = "success" if row["outcome"] == "success" else "failed"
        if row["outcome"] == "success" and cust is not None:
            volume[(cust, day)] += abs(amt)
        out[tx] = row
    return out, opening, bal
