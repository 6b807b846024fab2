"""Drift detection logic. It runs on executors, so this module is pickled by value."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from datetime import timedelta
from fractions import Fraction
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.streaming.state import GroupState

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_TIMESTAMP = -(2**62)
# pandas timestamps end in the year 2262. Dividing by this factor brings all timestamps into range.
TIME_SCALE_FACTOR = 64
STATE_SCHEMA = "time BIGINT, level BIGINT, streak INT"
BUCKET_STATE_SCHEMA = (
    "names ARRAY<STRING>, times ARRAY<BIGINT>, levels ARRAY<BIGINT>, streaks ARRAY<INT>"
)
# Passed to the stateful function as one array, since each column adds overhead to every call.
NUMERIC_FIELDS = (
    "time",
    "value",
    "slice",
    "is_known",
    "fork",
    "least",
    "greatest",
    "level",
    "streak",
)
ALARM_FIELDS = ["key", "slice", "id", "time", "value", "level", "alarm"]
CONDITION_FIELDS = ["fork", "least", "greatest"]

_RESULT_NUMERIC_FIELDS = [*CONDITION_FIELDS, "level", "streak", "alarm"]
_RESULT_ARROW_TYPE = pa.struct(
    {"is_known": pa.bool_()} | dict.fromkeys(_RESULT_NUMERIC_FIELDS, pa.int64())
)
_LEAST, _GREATEST = -(2**63), 2**63 - 1
_INITIAL_STATE = MIN_TIMESTAMP, 0, 0
_ALARMS_PER_RUN = 10_000
_MICROSECOND = timedelta(microseconds=1)

RESULT_SCHEMA = ", ".join(
    ["is_known BOOLEAN", *(f"{name} BIGINT" for name in _RESULT_NUMERIC_FIELDS)]
)


class DriftRule(NamedTuple):
    """Thresholds for detecting when integer readings drift from their key's baseline level.

    A reading is high or low if its relative deviation from the level exceeds `tolerance`. The level is
    then updated as an exponential moving average with smoothing factor 1 / `memory`, rounded down. An
    alarm is raised when a streak of consecutive high readings, or low ones, reaches length `series`.
    A key's first reading, and any after a gap longer than `silence`, resets the state: it is neither
    high nor low and becomes the new level.
    """

    tolerance: Fraction = Fraction(1, 4)
    memory: int = 8
    series: int = 3
    silence: timedelta = timedelta(days=7)

    def advance(self, level: int, streak: int, value: int) -> tuple[int, int]:
        """Return the level and the streak after a reading. A streak of low readings is negative."""
        if (
            abs(value - level) * self.tolerance.denominator
            <= abs(level) * self.tolerance.numerator
        ):
            streak = 0
        elif value > level:
            streak = min(max(streak, 0), self.series) + 1
        else:
            streak = max(min(streak, 0), -self.series) - 1
        return self.next_level(level, value), streak

    def next_level(self, level: int, value: int) -> int:
        return ((self.memory - 1) * level + value) // self.memory


class _SliceState:
    """Tracks the possible states within a slice when the preceding readings are unknown.

    The initial level's influence decays exponentially. Starting from the minimum and maximum possible
    levels, the bounds converge to less than `memory` apart within about 45 * `memory` readings. Rounding
    may prevent further convergence, so that reading is the *fork*: each level still possible before it
    is tracked as a separate *candidate*. Adjacent candidates that reach the same state are merged, and
    usually only one remains soon after.
    """

    def __init__(self, rule: DriftRule):
        self._rule = rule
        self._bounds = (_LEAST, _GREATEST)
        self._fork = MIN_TIMESTAMP
        # One tuple per candidate: (min level at the fork, max level at the fork, current level, streak).
        self._courses: list[tuple[int, int, int, int]] = []
        # The streak at the fork is also unknown, and affects this many more readings.
        self._n_unsure = rule.series

    def start_afresh(self, value: int, is_last: bool) -> list[tuple]:
        self._courses, self._n_unsure = [(_LEAST, _GREATEST, value, 0)], 0
        return [_unresolved_result()] if is_last else []

    def take(self, time: int, value: int, is_last: bool) -> list[tuple]:
        """Process one reading and return a `RESULT_SCHEMA` tuple for each row to emit."""
        rule, (low, high) = self._rule, self._bounds
        is_fork = not self._courses and high - low < rule.memory
        if is_fork:
            self._fork = time
            self._courses = [
                (
                    _LEAST if level == low else level,
                    _GREATEST if level == high else level,
                    level,
                    0,
                )
                for level in range(low, high + 1)
            ]
        elif not self._courses:
            self._bounds = rule.next_level(low, value), rule.next_level(high, value)
            return [_unresolved_result()]
        results = self._advance_courses(value, is_last)
        if not self._n_unsure:
            return results
        self._n_unsure -= 1
        return [_unresolved_result(time if is_fork else MIN_TIMESTAMP)]

    def _advance_courses(self, value: int, is_last: bool) -> list[tuple]:
        candidates, self._courses, results = self._courses, [], []
        for min_fork_level, max_fork_level, level, streak in candidates:
            state = self._rule.advance(level, streak, value)
            alarm = state[1] if abs(state[1]) == self._rule.series else 0
            if alarm or is_last:
                results.append(
                    (
                        True,
                        self._fork,
                        min_fork_level,
                        max_fork_level,
                        level,
                        streak,
                        alarm,
                    )
                )
            if self._courses and self._courses[-1][2:] == state:
                min_fork_level = self._courses.pop()[0]
            self._courses.append((min_fork_level, max_fork_level, *state))
        return results


def _unresolved_result(fork_time: int = MIN_TIMESTAMP) -> tuple:
    return False, fork_time, 0, 0, 0, 0, 0


def scan_slices(
    batches: Iterable[pa.RecordBatch], rule: DriftRule
) -> Iterator[pa.RecordBatch]:
    """Scan sorted slices of readings without their prior state, emitting only the rows needed downstream.

    A slice's first rows, up to just after its fork, are emitted as unresolved. Of the rest, the alarms
    and the last row are emitted once per candidate, with the state that precedes them. Such a row is
    valid if the actual level at time `fork` lies between its `least` and `greatest`.
    """
    max_gap_micros = rule.silence // _MICROSECOND
    slice_state = _SliceState(rule)
    for batch in batches:
        row_indices, results = [], []
        columns = (
            batch[name].to_numpy(False).tolist()
            for name in ("time", "previous", "value", "is_last")
        )
        for row_index, (time, previous_time, value, is_last) in enumerate(
            zip(*columns)
        ):
            if previous_time == MIN_TIMESTAMP:
                slice_state = _SliceState(rule)
            should_reset = (
                previous_time != MIN_TIMESTAMP and time - previous_time > max_gap_micros
            )
            for result in (
                slice_state.start_afresh(value, is_last)
                if should_reset
                else slice_state.take(time, value, is_last)
            ):
                row_indices.append(row_index)
                results.append(result)
        arrays = (
            batch.take(pa.array(row_indices, pa.int64())).columns
            + pa.array(results, _RESULT_ARROW_TYPE).flatten()
        )
        yield pa.record_batch(
            arrays,
            names=[*batch.schema.names, *(field.name for field in _RESULT_ARROW_TYPE)],
        )


def cluster_alarms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reorder the output of `scan_slices` to cluster alarm rows, so that a scan for them skips most Parquet pages."""
    alarm_buffer, n_alarms = [], 0
    for batch in batches:
        is_alarm = batch["alarm"].to_numpy() != 0
        yield batch.filter(~is_alarm)
        if is_alarm.any():
            alarm_buffer.append(batch.filter(is_alarm))
            n_alarms += alarm_buffer[-1].num_rows
        if n_alarms >= _ALARMS_PER_RUN:
            yield from alarm_buffer
            alarm_buffer, n_alarms = [], 0
    yield from alarm_buffer


def make_key_state_updater(rule: DriftRule):
    """Return the state update function that processes a key's unresolved rows from `scan_slices`.

    The function emits their alarms, plus the actual level at each fork in a row with `alarm` set to 0.
    """

    def update_state(
        key: tuple, pdfs: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        rows = (
            zip(pdf["id"].tolist(), map(np.ndarray.tolist, pdf["numbers"].tolist()))
            for pdf in pdfs
        )
        sorted_rows = sorted(
            (time, row_id, *rest) for row_id, (time, *rest) in chain.from_iterable(rows)
        )
        key_state, results = _update_key_state(
            rule, state.get if state.exists else _INITIAL_STATE, sorted_rows
        )
        state.update(key_state)
        state.setTimeoutTimestamp(_timeout_timestamp(rule, key_state[0]))
        if results:
            yield pd.DataFrame(
                [(*key, *result) for result in results], columns=ALARM_FIELDS
            )

    return update_state


def make_bucket_state_updater(rule: DriftRule):
    """Like `make_key_state_updater`, but the function processes all keys in a bucket in one call.

    The state has one entry per key, indexed by `name`, and times out when the earliest entry expires.
    """

    def update_state(
        _: tuple, pdfs: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        key_states = (
            {name: key_state for name, *key_state in zip(*state.get)}
            if state.exists
            else {}
        )
        results = []
        if not state.hasTimedOut:
            pdf = pd.concat(pdfs)
            names, (times, *numeric_columns) = (
                pdf["name"].tolist(),
                np.array(pdf["numbers"].tolist()).T.tolist(),
            )
            keys_by_name = dict(zip(names, pdf["key"].tolist()))
            for name, readings in groupby(
                sorted(zip(names, zip(times, pdf["id"].tolist(), *numeric_columns))),
                itemgetter(0),
            ):
                key_states[name], key_results = _update_key_state(
                    rule,
                    key_states.get(name, _INITIAL_STATE),
                    map(itemgetter(1), readings),
                )
                results += [(keys_by_name[name], *result) for result in key_results]
        watermark = state.getCurrentWatermarkMs()
        if active_states := [
            (name, *key_state)
            for name, key_state in key_states.items()
            if _timeout_timestamp(rule, key_state[0]) >= watermark
        ]:
            state.update(tuple(map(list, zip(*active_states))))
            state.setTimeoutTimestamp(
                _timeout_timestamp(rule, min(map(itemgetter(1), active_states)))
            )
        else:
            state.remove()
        if results:
            yield pd.DataFrame(results, columns=ALARM_FIELDS)

    return update_state


def _timeout_timestamp(rule: DriftRule, last_event_time: int) -> int:
    """Return the expiry time of a key's state in milliseconds, scaled down by `TIME_SCALE_FACTOR`."""
    return (
        last_event_time + rule.silence // _MICROSECOND
    ) // TIME_SCALE_FACTOR // 1000 + 1


def _update_key_state(
    rule: DriftRule, key_state: Sequence[int], sorted_rows: Iterable[tuple]
) -> tuple[tuple, list[tuple]]:
    """Apply a key's rows to its `STATE_SCHEMA` state. Return the new state and the result rows without the key."""
    max_gap_micros, (last_event_time, level, streak) = (
        rule.silence // _MICROSECOND,
        key_state,
    )
    results, fork_level = [], 0
    for (
        time,
        row_id,
        value,
        slice_id,
        is_known,
        fork_time,
        min_fork_level,
        max_fork_level,
        *candidate_state,
    ) in sorted_rows:
        if is_known:
            if min_fork_level <= fork_level <= max_fork_level:
                level, streak = rule.advance(*candidate_state, value)
        elif time - last_event_time > max_gap_micros:
            level, streak = value, 0
        else:
            previous_level, (level, streak) = level, rule.advance(level, streak, value)
            if fork_time != MIN_TIMESTAMP:
                fork_level = previous_level
                results.append((slice_id, row_id, time, value, previous_level, 0))
            if abs(streak) == rule.series:
                results.append((slice_id, row_id, time, value, previous_level, streak))
        last_event_time = time
    return (last_event_time, level, streak), results
