"""The change-feed check against a one-by-one replay of random feeds."""

from __future__ import annotations

import datetime as dt
import random

from feeledger.operators.quality import check_payment_changes
from feeledger.schemas import PAYMENT_CHANGES, PAYMENT_SPLITS

DAY = dt.date(2026, 1, 1)


def replay(payments, changes):
    """Problems found by keeping every payment's state change by change."""
    state = {p[0]: (p[1], p[3]) for p in payments}
    ever, found = set(state), set()
    for c in sorted(changes, key=lambda c: c["change_seq"]):
        pid, new = c["payment_id"], (c["new_sale_id"], c["new_amount"])
        if c["change_type"] != "insert":
            if pid not in ever:
                found.add((c["change_seq"], "unknown_payment"))
            elif state.get(pid) != (c["old_sale_id"], c["old_amount"]):
                found.add((c["change_seq"], "stale_old_values"))
        if c["change_type"] == "insert":
            state[pid] = new
            ever.add(pid)
        elif c["change_type"] == "delete":
            state.pop(pid, None)
        elif pid in state:
            state[pid] = new
    return found


def test_change_check_equals_a_replay(spark):
    # made up for the test: payments 1-3 are stored, 4-8 may never exist
    random.seed(4)
    payments = [(k, 10 + k, DAY, None, "Cash") for k in (1, 2, 3)]
    changes, state = [], {1: 11, 2: 12, 3: 13}
    for seq in range(300):
        pid = random.randint(1, 8) + 10 * (seq // 12)
        if seq % 12 == 0:
            payments.append((pid, 50, DAY, None, "Cash"))
            state[pid] = 50
        kind = random.choice(["insert", "update", "update", "delete"])
        old = None if kind == "insert" else state.get(pid, 99) if random.random() < 0.8 else 98
        new = None if kind == "delete" else random.randint(10, 15)
        row = {name: None for name in PAYMENT_CHANGES.fieldNames()}
        row |= {"change_seq": seq, "change_type": kind, "payment_id": pid, "old_sale_id": old, "new_sale_id": new}
        if new is not None:
            row |= {"new_payment_date": DAY, "new_payment_method": "UPI"}
        changes.append(row)
        if kind != "update" or pid in state:
            state[pid] = new
            if new is None:
                del state[pid]
    payments = list({p[0]: p for p in payments}.values())
    feed = spark.createDataFrame([tuple(c[n] for n in PAYMENT_CHANGES.fieldNames()) for c in changes], PAYMENT_CHANGES)
    got = check_payment_changes(spark.createDataFrame(payments, PAYMENT_SPLITS), feed).collect()
    assert {(r.change_seq, r.problem) for r in got} == replay(payments, changes)
