"""The per-code state of the streams, called directly with made-up observations."""

import datetime as dt
import random

from pyspark.sql import Row

from changewatch.streaming import state as S


class FakeList(list):
    def get(self):
        return iter(list(self))

    def put(self, rows):
        self[:] = rows

    appendList = list.extend


class FakeValue:
    value = None

    def exists(self):
        return self.value is not None

    def get(self):
        return self.value

    def update(self, value):
        self.value = value


class FakeHandle:
    def getListState(self, name, schema):
        return FakeList()

    def getValueState(self, name, schema):
        return FakeValue()


def _code(known=None):
    code = S.CodeState()
    code.init(FakeHandle())
    if known is not None:
        code.handleInitialState(("c",), Row(pm_update_date_old=known), None)
    return code


def _seen(run, date, version=0, source=1, status="OK"):
    return Row(drug_code="c", run_id=run, version=version, source_id=source, fetch_status=status, pm_update_date=date,
               dpd_url=f"u{source}", checked_on=dt.date(2025, 1, run))


def _final(log):
    latest = {row.run_id: row for row in sorted(log, key=lambda row: row.seq)}
    return {run: (row.pm_update_date, row.pm_update_date_old) for run, row in latest.items() if row.op == "add"}


A, B, C = (dt.date(2024, month, 1) for month in (1, 2, 3))


def test_batches_in_any_order_give_the_same_changes():
    pick = random.Random(5)
    rows = [_seen(pick.randint(1, 9), pick.choice([A, B, C, None]), source=k, status=pick.choice(["OK", "FAILED"])) for k in range(60)]
    finals = set()
    for size in (60, 7, 1):
        code, log = _code(B), []
        pick.shuffle(rows)
        for start in range(0, len(rows), size):
            log += code.handleInputRows(("c",), iter(rows[start:start + size]), None)
        assert [row.seq for row in log] == list(range(1, len(log) + 1))
        finals.add(str(sorted(_final(log).items())))
    assert len(finals) == 1


def test_a_late_observation_moves_later_changes():
    code = _code(A)
    assert _final(log := list(code.handleInputRows(("c",), iter([_seen(3, B), _seen(4, None)]), None))) == {3: (B, A)}
    log += code.handleInputRows(("c",), iter([_seen(2, B)]), None)
    assert _final(log) == {2: (B, A)} and [row.op for row in log] == ["add", "add", "remove"]
    assert list(code.handleInputRows(("c",), iter([_seen(2, B)]), None)) == []


def test_a_newer_version_takes_the_old_result_back():
    code = _code()
    log = list(code.handleInputRows(("c",), iter([_seen(1, None, version=0, status="HTTP_404")]), None))
    log += code.handleInputRows(("c",), iter([_seen(1, A, version=1)]), None)
    assert _final(log) == {1: (A, None)}
    log += code.handleInputRows(("c",), iter([_seen(1, None, version=0)]), None)
    assert _final(log) == {1: (A, None)}


def test_a_batch_stores_only_the_runs_it_touches():
    code = _code()
    list(code.handleInputRows(("c",), iter([_seen(run, A) for run in range(1, 9)]), None))
    stored = list(code.seen)
    list(code.handleInputRows(("c",), iter([_seen(3, B, version=1)]), None))
    assert code.seen[:8] == stored and len(code.seen) == 9
    for version in range(2, 30):  # replaced observations don't pile up
        list(code.handleInputRows(("c",), iter([_seen(3, B, version=version)]), None))
    assert len(code.seen) <= 18
