"""Changes between two builds against a plain count of values per key."""

from __future__ import annotations

import json
from collections import Counter

from orderhouse.plans.comparison import changed_keys, changed_rows, compare_builds
from orderhouse.plans.warehouse import build_warehouse
from tests.conftest import data_dir

OLD = [("a", 1, "x", 1.0), ("b", 1, None, 2.0), ("b", 2, "y", 3.0), (None, 1, "n", 4.0), ("d", 1, "p", 5.0), ("d", 1, "q", 6.0), ("e", 1, "r", 7.0), ("f", 1, "s", 8.0)]
NEW = [("a", 1, "x", 1.0), ("b", 1, "z", 2.0), ("c", 1, "y", 3.0), (None, 1, "n", 4.5), ("d", 1, "q", 6.0), ("d", 1, "p", 5.0), ("e", 1, "r", 7.0), ("e", 1, "r", 7.0), ("f", 1, "s", 8.0)]


def expected(new, old, names):
    out = {}
    for key in {r[:2] for r in new + old}:
        ours, theirs = ([r for r in rows if r[:2] == key] for rows in (new, old))
        differing = sorted(n for i, n in enumerate(names) if Counter(r[i] for r in ours) != Counter(r[i] for r in theirs))
        out[key] = ("added", None) if not theirs else ("removed", None) if not ours else ("changed", differing) if differing else ("same", None)
    return out


def test_changes_equal_a_count_of_values(spark):
    names, keys = ["k", "n", "text", "money"], ("k", "n")
    frames = [spark.createDataFrame(rows, "k string, n int, text string, money double") for rows in (NEW, OLD)]
    for (new, old), (a, b) in (((NEW, OLD), frames), ((OLD, NEW), frames[::-1]), ((NEW, NEW), [frames[0]] * 2), ((NEW, []), [frames[0], frames[1].limit(0)])):
        changes = changed_keys(a, b, keys)
        want = expected(new, old, names)
        assert {(r.k, r.n): (r._change, r._columns) for r in changes.collect()} == want
        written = changed_rows(a, b, keys, changes).collect()
        for side, rows in (("new", new), ("old", old)):
            values = Counter(tuple(json.loads(r[side]).values()) for r in written if r[side])
            assert values == Counter(r for r in rows if want[r[:2]][0] != "same")


def test_a_build_equals_itself(spark, scratch_dir):
    build_warehouse(spark, data_dir("odd"), out_dir=scratch_dir)
    found = compare_builds(spark, scratch_dir, scratch_dir).collect()
    assert len(found) == 7
    assert all((r.added_keys, r.removed_keys, r.changed_keys, r.changed_columns) == (0, 0, 0, []) and r.same_keys > 0 for r in found)


def test_changed_rows_move_once(spark):
    frames = [spark.createDataFrame(rows, "k string, n int, text string, money double") for rows in (NEW, OLD)]
    changes = changed_keys(*frames, ("k", "n")).localCheckpoint()
    plan = changed_rows(*frames, ("k", "n"), changes)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan
