"""Keyed state for streams: word counters, with and without timers."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql.streaming.state import GroupState
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType


class WordCounter(StatefulProcessor):
    """A durable count per word.  It is emitted when input arrives and again by a wall-clock timer ``settle_ms`` after the
    word's last input; with ``repeat`` the timer starts anew each time."""

    def __init__(self, settle_ms: int | None = None, repeat: bool = False):
        self.settle_ms, self.repeat = settle_ms, repeat

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.count = handle.getValueState("count", StructType([StructField("count", LongType())]))

    def _restart_timer(self, now: int) -> None:
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        self.handle.registerTimer(now + self.settle_ms)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        total = sum(int(batch["n"].sum()) for batch in rows) + (int(self.count.get()[0]) if self.count.exists() else 0)
        self.count.update((total,))
        if self.settle_ms is not None:
            self._restart_timer(timerValues.getCurrentProcessingTimeInMs())
        yield pd.DataFrame({"word": [key[0]], "count": [total], "source": ["input"]})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        if self.repeat:
            self.handle.registerTimer(timerValues.getCurrentProcessingTimeInMs() + self.settle_ms)
        yield pd.DataFrame({"word": [key[0]], "count": [int(self.count.get()[0])], "source": ["timer"]})

    def close(self) -> None:
        pass


class SilenceWatcher(StatefulProcessor):
    """Tells when a symbol has had no tick for longer than ``quiet_ms`` by the clock, and takes it back if a late tick shows
    otherwise.  The state is the time of the newest tick and whether its silence has been told."""

    def __init__(self, quiet_ms: int):
        self.quiet_ms = quiet_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.newest = handle.getValueState("newest", "ms long, told boolean")

    def _alert(self, symbol: str, since: int, until: int | None, status: str) -> pd.DataFrame:
        times = pd.to_datetime(pd.Series([since, until], dtype="Int64"), unit="ms")
        return pd.DataFrame({"symbol": [symbol], "silent_from": times[:1], "silent_until": [times[1]], "status": [status]})

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        before, told = self.newest.get() if self.newest.exists() else (None, False)
        newest, following = before, None
        for batch in rows:
            newest = max([int(batch["ms"].max())] + ([] if newest is None else [newest]))
            later = batch["ms"][batch["ms"] > before] if told else []
            if len(later):
                following = min([int(later.min())] + ([] if following is None else [following]))
        if newest == before:
            return
        if told:
            over = following - before > self.quiet_ms
            yield self._alert(key[0], before, following if over else None, "over" if over else "withdrawn")
        self.newest.update((newest, False))
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        self.handle.registerTimer(newest + self.quiet_ms + 1)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        newest = self.newest.get()[0]
        self.newest.update((newest, True))
        yield self._alert(key[0], newest, None, "silent")

    def close(self) -> None:
        pass


SILENCE_OUTPUT = "symbol string, silent_from timestamp, silent_until timestamp, status string"
WORD_COUNTER_OUTPUT = "word string, count long, source string"


RUNNING_COUNT_OUTPUT = StructType([
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("pos", IntegerType()),
    StructField("token", StringType()),
    StructField("running_count", LongType()),
])
RUNNING_COUNT_STATE = StructType([StructField("count", LongType())])


def running_count_step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Number the occurrences of one token in stream order, continuing from the count in state.

    Inside a micro-batch occurrences are ordered by (timestamp, partition,
    offset, position); between micro-batches arrival order holds.
    """
    frame = pd.concat(list(batches), ignore_index=True).sort_values(
        ["timestamp", "partition", "offset", "pos"], kind="stable")
    start = int(state.get[0]) if state.exists else 0
    counts = pd.Series(range(start + 1, start + 1 + len(frame)), index=frame.index, dtype="int64")
    state.update((start + len(frame),))
    yield pd.DataFrame({"partition": frame["partition"].astype("int32"), "offset": frame["offset"].astype("int64"),
                        "pos": frame["pos"].astype("int32"), "token": frame["token"], "running_count": counts})
