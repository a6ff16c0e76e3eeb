"""Figures of open cycles, from made-up events of one line."""

import pandas as pd

from cyclewise.streaming.jobs import ABSENT, provisional_updater, summarise_events


class State:
    """Stands in for Spark's state of one group."""

    def __init__(self):
        self.exists, self.hasTimedOut, self.get = False, False, None

    def update(self, value):
        self.exists, self.get = True, value

    def setTimeoutDuration(self, ms):
        pass


def _summaries(*events):
    frame = pd.DataFrame([("L", *event) for event in events], columns=["line_id", "is_request", "second", "status"])
    return summarise_events(iter([frame]))


def _figures(update, state):
    state.hasTimedOut = True
    rows = [tuple(row) for frame in update(("L",), iter([]), state) for row in frame.itertuples(index=False)]
    state.hasTimedOut = False
    return rows


def test_open_cycle_counts_readings_before_and_after_its_request_arrives():
    update, state = provisional_updater(10), State()
    list(update(("L",), _summaries((False, 90, 63), (False, 110, 1), (False, ABSENT, 1)), state))
    assert _figures(update, state) == []
    list(update(("L",), _summaries((True, 100, ABSENT)), state))
    assert _figures(update, state) == [("L", 100, 1, 110, 1)]
    # The cycle stays open after its figures were reported; an older request changes nothing.
    list(update(("L",), _summaries((False, 130, ABSENT), (False, 120, 3), (True, 50, ABSENT)), state))
    assert _figures(update, state) == [("L", 100, 3, 130, ABSENT)]
    list(update(("L",), _summaries((True, 130, ABSENT)), state))
    assert _figures(update, state) == [("L", 130, 0, ABSENT, ABSENT)]


def test_replayed_readings_count_once_within_and_across_batches():
    columns = ["line_id", "seq", "is_request", "second", "status"]
    update, state = provisional_updater(10), State()
    for rows in ([(1, True, 100, ABSENT), (1, False, 110, 1), (2, False, 110, 1), (2, False, 110, 1)],
                 [(2, False, 110, 1), (3, False, 120, 3), (ABSENT, False, 115, 1), (ABSENT, False, 115, 1)]):
        frame = pd.DataFrame([("L", *row) for row in rows], columns=columns)
        list(update(("L",), summarise_events(iter([frame])), state))
    # Readings 1 to 3 and the two without a number.
    assert _figures(update, state) == [("L", 100, 5, 120, 3)]
