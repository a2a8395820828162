"""A sequential statement of the reconciliation rules, for checking the set-based plans.

For each trade it starts from the stored row and walks the events in the order
(updated_at, version, arrival), exactly as the rules are written.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

COLS = ["trade_id", "portfolio", "counterparty", "instrument", "quantity", "price", "version",
        "trade_date", "maturity_date", "updated_at", "status"]


def reconcile(events, stored, d: dt.date, scope="touched"):
    """events: dicts with the 11 columns and ``seq``; stored: dict trade_id -> dict.

    Returns (final rows by trade_id, list of (event, reason), list of (event, decision, prior)).
    """
    by_trade = defaultdict(list)
    for e in events:
        by_trade[e["trade_id"]].append(e)
    finals, rejected, labels = {}, [], []
    keys = set(by_trade) | (set(stored) if scope == "all" else set())
    for tid in keys:
        current = dict(stored[tid]) if tid in stored else None
        prior = current["version"] if current else None
        for e in sorted(by_trade.get(tid, []), key=lambda e: (e["updated_at"], e["version"], e["seq"])):
            if e["maturity_date"] < d:
                rejected.append((e, "INVALID_MATURITY_DATE"))
                labels.append((e, "INVALID_MATURITY_DATE", prior))
                continue
            if current is not None and e["version"] < current["version"]:
                rejected.append((e, "LOWER_VERSION"))
                labels.append((e, "LOWER_VERSION", prior))
                continue
            label = "NEW" if prior is None else ("REPLACE" if e["version"] == prior else "UPGRADE")
            labels.append((e, label, prior))
            current = dict(e)
            prior = e["version"]
        if current is not None:
            current = {c: current[c] for c in COLS}
            current["status"] = "EXPIRED" if current["maturity_date"] < d else "VALID"
            finals[tid] = current
    return finals, rejected, labels
