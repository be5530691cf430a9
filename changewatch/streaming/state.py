"""Per-code state of the streaming monitor.

The state of one code is a list of its observations, at least one for each run
that it was seen in, and the last known date from before the first run, which is
read once, when the stream starts.  A code's changes follow from those alone, so
each batch only adds observations of the runs that it touches, and gives out the
changes that differ now as ``add`` or ``remove`` rows with a per-code sequence
number.  A late event
therefore lands in its own run's place, and the latest row per
``(drug_code, run_id)`` in the change log is the truth.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

from pyspark.sql import Row
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

#: An observation of a code in a run, as far as its batch knows.  One of a greater
#: ``version`` replaces the one before it; of two with the same, the first by the
#: monitor's order counts.
OBSERVATION = ("version bigint, source_id bigint, fetch_status string, pm_update_date date, "
               "dpd_url string, checked_on date")
INPUT_SCHEMA = f"drug_code string, run_id bigint, {OBSERVATION}"
OUTPUT_SCHEMA = ("drug_code string, run_id bigint, pm_update_date date, pm_update_date_old date, "
                 "detected_on date, dpd_url string, fetch_status string, op string, seq bigint")

_OUT = Row(*[column.split()[0] for column in OUTPUT_SCHEMA.split(", ")])
VERSION, SOURCE, STATUS, DATE, URL, DAY = range(6)


def _order(seen: tuple) -> tuple:
    # The greatest version first; then a null date, the later date, the smaller
    # status text and the smaller id, as in the batch reduction.
    date = seen[DATE]
    return -seen[VERSION], date is not None, -date.toordinal() if date else 0, seen[STATUS], seen[SOURCE]


def _keep_first(runs: dict[int, tuple], row: tuple) -> bool:
    """Put an observation, behind its run, into ``runs`` unless a better one is there."""
    run, *seen = row
    if run in runs and _order(seen) >= _order(runs[run]):
        return False
    runs[run] = tuple(seen)
    return True


def changes(runs: dict[int, tuple], known: Any) -> dict[int, tuple]:
    """By run, the date, the date before it, and the day, link and status of each change."""
    found = {}
    for run in sorted(runs):
        seen = runs[run]
        if seen[DATE] is not None and seen[DATE] != known:
            found[run] = (seen[DATE], known, seen[DAY], seen[URL], seen[STATUS])
            known = seen[DATE]
    return found


class CodeState(StatefulProcessor):
    """Folds a code's new observations into its state and gives out what changes."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getListState("seen", f"run_id bigint, {OBSERVATION}")
        self.known = handle.getValueState("known", "pm_update_date date")
        self.last_seq = handle.getValueState("last_seq", "seq bigint")

    def handleInitialState(self, key: tuple, initialState: Row, timerValues: Any) -> None:
        self.known.update((initialState["pm_update_date_old"],))

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        known = self.known.get()[0] if self.known.exists() else None
        runs: dict[int, tuple] = {}
        stored = [_keep_first(runs, tuple(row)) for row in self.seen.get()]
        before = changes(runs, known)
        new = [(row["run_id"], row["version"], row["source_id"], row["fetch_status"], row["pm_update_date"], row["dpd_url"], row["checked_on"])
               for row in rows]
        touched = {row[0] for row in new if _keep_first(runs, row)}
        if len(stored) > 2 * len(runs):  # replaced observations are in the majority
            self.seen.put([(run, *seen) for run, seen in runs.items()])
        elif touched:
            self.seen.appendList([(run, *runs[run]) for run in touched])
        now = changes(runs, known)
        differ = [run for run in sorted(now.keys() | before.keys()) if now.get(run) != before.get(run)]
        if differ:
            seq = self.last_seq.get()[0] if self.last_seq.exists() else 0
            self.last_seq.update((seq + len(differ),))
            for seq, run in enumerate(differ, seq + 1):
                op = "add" if run in now else "remove"
                yield _OUT(key[0], run, *(now.get(run) or before[run]), op, seq)

    def close(self) -> None:
        pass
