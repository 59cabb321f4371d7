"""SCD2 history against a plain Python simulation of the load-by-load rules."""

import datetime as dt
import random
from collections import Counter

import pytest

from cambio.operators import scd2
from cambio.plans import history as hist
from cambio.plans.snapshots import advance_snapshot, upsert_current_users
from cambio.schemas import USER_EXTRACTS
from tests.helpers import multiset


def simulate(extract_rows):
    """Apply loads in order: returns (versions, quarantine, upserted)."""
    loads = sorted({r[0] for r in extract_rows})
    versions = []  # dicts
    quarantine = []
    upserted = {}
    for load in loads:
        keys = {}
        for load_at, user, level, created, updated in extract_rows:
            if load_at != load:
                continue
            key = user.strip(" ")
            keys.setdefault(key, set()).add((key, level, created, updated))
        for key, distinct in keys.items():
            bad = key == "" or len(distinct) > 1 or any(r[1] is None or r[3] is None for r in distinct)
            if bad:
                for r in distinct:
                    reason = (
                        "blank_key" if r[0] == "" else "null_updated_at" if r[3] is None
                        else "null_level" if r[1] is None else "conflicting_duplicate"
                    )
                    quarantine.append((load,) + r + (reason,))
                continue
            (_, level, created, updated) = next(iter(distinct))
            upserted[key] = (key, level, created, updated, load)
            open_v = [v for v in versions if v["user_id"] == key and v["valid_to"] is None]
            if not open_v:
                versions.append(dict(user_id=key, level=level, created=created, updated=updated, valid_to=None))
            elif updated > open_v[0]["updated"]:
                open_v[0]["valid_to"] = updated
                versions.append(dict(user_id=key, level=level, created=created, updated=updated, valid_to=None))
        for v in versions:
            if v["valid_to"] is None and v["user_id"] not in keys:
                v["valid_to"] = load
    snap = Counter(
        (v["user_id"], v["level"], v["created"], v["updated"], v["updated"], v["valid_to"]) for v in versions
    )
    return snap, Counter(quarantine), Counter(upserted.values())


def random_extracts(seed: int):
    rnd = random.Random(seed)
    base = dt.datetime(2025, 1, 1)
    loads = [base + dt.timedelta(days=7 * i, hours=2) for i in range(6)]
    out = []
    for k in range(14):
        user = f"{100 + k}"
        created = base - dt.timedelta(days=rnd.randint(10, 400))
        updated = created
        level = rnd.randint(1, 4)
        for load in loads:
            if rnd.random() < 0.2:
                continue  # absent from this load (deleted, may return)
            r = rnd.random()
            if r < 0.3:
                updated = updated + dt.timedelta(hours=rnd.randint(1, 300))
                level = rnd.randint(1, 4)
            elif r < 0.4:
                level = rnd.randint(1, 4)  # level change without a new time
            elif r < 0.45:
                updated = updated - dt.timedelta(hours=5)  # stale replica
            shown = user if rnd.random() > 0.15 else f" {user} "
            row = (load, shown, level, created, updated)
            out.append(row)
            x = rnd.random()
            if x < 0.1:
                out.append(row)  # exact copy
            elif x < 0.15:
                out.append((load, user, (level % 4) + 1, created, updated))  # conflicting copy
            elif x < 0.2:
                out.append((load, user, None, created, updated))
            elif x < 0.23:
                out.append((load, user, level, created, None))
        if rnd.random() < 0.3:
            out.append((loads[rnd.randint(0, 5)], "  ", 1, created, updated))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_rebuild_and_incremental_match_simulation(spark, tmp_path, seed):
    data = random_extracts(seed)
    extracts = spark.createDataFrame(data, USER_EXTRACTS)
    expected_snap, expected_q, expected_up = simulate(data)
    cols = ["user_id", "kyc_level", "created_at", "updated_at", "scd_valid_from", "scd_valid_to"]

    rebuilt = hist.kyc_snapshot(extracts)
    assert multiset(rebuilt, cols) == expected_snap
    assert rebuilt.select("scd_id").distinct().count() == rebuilt.count()

    incremental = advance_snapshot(spark, extracts, str(tmp_path / "state"))
    assert multiset(incremental, cols) == expected_snap

    assert multiset(hist.extract_quarantine(extracts)) == expected_q
    assert multiset(upsert_current_users(spark, extracts, str(tmp_path / "users"))) == expected_up


def test_resume_and_replay(spark, tmp_path):
    data = random_extracts(7)
    extracts = spark.createDataFrame(data, USER_EXTRACTS)
    loads = sorted({r[0] for r in data})
    state = str(tmp_path / "state")
    advance_snapshot(spark, extracts, state, loads[:3])
    resumed = advance_snapshot(spark, extracts, state, loads)
    cols = ["user_id", "kyc_level", "scd_valid_from", "scd_valid_to"]
    assert multiset(resumed, cols) == multiset(hist.kyc_snapshot(extracts), cols)
    again = advance_snapshot(spark, extracts, state, loads)
    assert multiset(again) == multiset(resumed)


def test_applying_a_load_twice_changes_nothing(spark):
    data = random_extracts(11)
    extracts = spark.createDataFrame(data, USER_EXTRACTS)
    snap = hist.kyc_snapshot(extracts)
    last = max(r[0] for r in data)
    keyed = scd2.keys_per_load(hist.classify_extracts(extracts.filter(extracts.load_at == last)))
    assert multiset(scd2.scd2_apply(snap, keyed, last)) == multiset(snap)
    assert scd2.scd2_changes(snap, keyed, last).count() == 0


def test_history_ranges_are_contiguous(spark):
    data = random_extracts(5)
    snap = hist.kyc_snapshot(spark.createDataFrame(data, USER_EXTRACTS))
    ranges = {}
    for r in hist.kyc_history(snap).collect():
        ranges.setdefault(r.user_id, []).append((r.kyc_version, r.valid_from, r.valid_to, r.is_current))
    for user, rs in ranges.items():
        rs.sort()
        assert [v for v, *_ in rs] == list(range(1, len(rs) + 1))
        for (_, _, end, _), (_, start, _, _) in zip(rs, rs[1:]):
            assert end == start
        assert rs[-1][3] and not any(cur for *_, cur in rs[:-1])


def test_latest_load_change_set(spark):
    from cambio.plans.snapshots import latest_load_changes

    data = random_extracts(9)
    last = max(r[0] for r in data)
    before, _, _ = simulate([r for r in data if r[0] != last])
    after, _, _ = simulate(data)
    expected = Counter()
    for (user, level, created, updated, start, end), n in (after - before).items():
        was_open = before[(user, level, created, updated, start, None)] > 0
        expected[(user, level, start, end, "close" if was_open and end is not None else "insert")] += n
    _, changes = latest_load_changes(spark.createDataFrame(data, USER_EXTRACTS))
    got = multiset(changes, ["user_id", "kyc_level", "scd_valid_from", "scd_valid_to", "change"])
    assert got == expected
