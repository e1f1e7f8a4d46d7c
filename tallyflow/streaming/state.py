"""Keyed running state for streams: the balance each entry sees on arrival.

Per account the state holds the running balance, how many entries it has absorbed and the
highest ``seq`` among them. ``seq`` rises across micro-batches, so an entry at or below that
mark has been delivered before and is skipped. Within a micro-batch a key's rows are sorted
by ``seq`` before accumulating, so the result equals the batch arrival balance. With
``max_events`` the state is cleared after that many entries (the count restarts), and with
``ttl_ms`` an idle key's state expires. This is the only Python in the streaming ledger:
Spark has no built-in running aggregate that emits every input row.

Rows of one key in one micro-batch go to one task, so a hot key is bounded by the trigger
size; the batch ledger (:mod:`tallyflow.operators.ledger`) splits hot keys instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

OUTPUT_SCHEMA = "account string, seq long, created_on int, bill_date int, amount long, balance long"
STATE_SCHEMA = "balance long, events long, last_seq long"


def _accumulate(max_events: int | None, ttl_ms: int | None):
    def fn(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        rows = pd.concat(list(batches)).drop_duplicates("seq").sort_values("seq")
        balance, events, last_seq = state.get if state.exists else (0, 0, None)
        if last_seq is not None:
            rows = rows[rows["seq"] > last_seq]
        if len(rows):
            # Entries between two resets of the state share a span; the first one continues the old balance.
            place = events + np.arange(len(rows))
            span = place // max_events if max_events else np.zeros_like(place)
            rows = rows.assign(balance=rows["amount"].groupby(span).cumsum() + np.where(span == 0, balance, 0))
            events = int(place[-1] % max_events if max_events else place[-1]) + 1
            state.update((int(rows["balance"].iloc[-1]), events, int(rows["seq"].iloc[-1])))
        if ttl_ms:
            state.setTimeoutDuration(ttl_ms)
        if len(rows):
            yield rows[["account", "seq", "created_on", "bill_date", "amount", "balance"]]
    return fn


def running_balance_stream(entries: DataFrame, max_events: int | None = None,
                           ttl_ms: int | None = None) -> DataFrame:
    """Arrival balance per entry of a stream of ledger entries (``account, seq, ...``)."""
    timeout = GroupStateTimeout.ProcessingTimeTimeout if ttl_ms else GroupStateTimeout.NoTimeout
    return entries.groupBy("account").applyInPandasWithState(
        _accumulate(max_events, ttl_ms), OUTPUT_SCHEMA, STATE_SCHEMA, "append", timeout)
