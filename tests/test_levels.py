"""Check that scanning a key's readings in arbitrary slices and merging them matches a sequential scan."""

import random
from datetime import timedelta
from fractions import Fraction
from itertools import accumulate, pairwise
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from stepgate.streaming.levels import (
    MIN_TIMESTAMP,
    NUMERIC_FIELDS,
    DriftRule,
    scan_slices,
    make_key_state_updater,
)

STATE_TTL = 10
VALUE_POOLS = [
    [5, 6],
    [0, 1, 2],
    [-6, -5],
    [1000, 1001],
    [7],
    [0, 3, 100, 400],
    [-(2**63), 2**63 - 1],
]
RULES = st.builds(
    DriftRule,
    st.sampled_from([Fraction(0), Fraction(1, 4), Fraction(3, 2)]),
    st.integers(1, 9),
    st.integers(1, 4),
    st.just(timedelta(microseconds=STATE_TTL)),
)


def reference_alarms(times, values, rule):
    """Return the alarms as (position, previous level, signed run length) tuples, and the final level."""
    alarms, previous_time = [], MIN_TIMESTAMP
    for position, (time, value) in enumerate(zip(times, values)):
        if time - previous_time > STATE_TTL:
            level, direction, run_length = value, 0, 0
        else:
            drift_sign = (
                (1 if value > level else -1)
                if abs(value - level) > abs(level) * rule.tolerance
                else 0
            )
            direction, run_length = drift_sign, (
                run_length + 1 if drift_sign == direction else 1
            )
            if direction and run_length == rule.series:
                alarms.append((position, level, direction * run_length))
            level += (value - level) // rule.memory
        previous_time = time
    return alarms, level


def sliced(times, values, boundaries):
    for slice_index, (start, end) in enumerate(pairwise(boundaries)):
        for i in range(start, end):
            slice_fields = {
                "slice": slice_index,
                "previous": times[i - 1] if i > start else MIN_TIMESTAMP,
                "is_last": i == end - 1,
            }
            yield {"id": i, "time": times[i], "value": values[i], **slice_fields}


@settings(max_examples=100, deadline=None)
@given(RULES, st.sampled_from(VALUE_POOLS), st.integers(-9, 9), st.integers())
def test_merged_slices_match_sequential_scan_with_few_unresolved_rows(
    rule, pool, first_value, seed
):
    rng, n = random.Random(seed), 2000
    times = list(
        accumulate(
            rng.choices([0, 1, STATE_TTL, STATE_TTL + 1], [500, 2000, 20, 1], k=n)
        )
    )
    values = [first_value, *rng.choices(pool, k=n - 1)]
    boundaries = sorted({0, n, *rng.sample(range(n), 3)})
    batches = pa.Table.from_pylist(list(sliced(times, values, boundaries))).to_batches(
        300
    )
    scan_output = [
        row for batch in scan_slices(batches, rule) for row in batch.to_pylist()
    ]

    rows_to_merge = [
        row for row in scan_output if row["is_last"] or not row["is_known"]
    ]
    rows = [
        (row["id"], np.array([row[name] for name in NUMERIC_FIELDS], np.int64))
        for row in reversed(rows_to_merge)
    ]
    state = Mock(hasTimedOut=False, exists=False)
    output_pdfs = make_key_state_updater(rule)(
        ("key",), [pd.DataFrame(rows, columns=["id", "numbers"])], state
    )
    actual = [row for pdf in output_pdfs for row in pdf.to_dict("records")]
    fork_level_by_slice = {
        row["slice"]: row["level"] for row in actual if not row["alarm"]
    }
    actual += [
        row
        for row in scan_output
        if row["least"] <= fork_level_by_slice.get(row["slice"], 0) <= row["greatest"]
    ]

    alarms, level = reference_alarms(times, values, rule)
    assert (
        sorted(
            (row["id"], row["level"], row["alarm"]) for row in actual if row["alarm"]
        )
        == alarms
    )
    assert state.update.call_args.args[0][:2] == (times[-1], level)
    assert len(rows_to_merge) <= (len(boundaries) - 1) * (
        46 * rule.memory + rule.series
    )
