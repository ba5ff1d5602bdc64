"""The score-driven rule on hand-traced cases (times in seconds)."""

from __future__ import annotations

import pytest

from fulgur.operators.adaptive import AdaptiveParams, run_rule_local

P = AdaptiveParams()
HI = 0.9


def row(t, kind):
    """Build one strike row: cg = CG20; calm; low (p10 0.3); near (p15 and
    p3km 0.3); masked (only p3km 0.3)."""
    if kind == "cg":
        return (t, True, HI, HI, HI, HI)
    if kind == "calm":
        return (t, False, HI, HI, HI, HI)
    if kind == "low":
        return (t, False, 0.3, HI, HI, HI)
    if kind == "near":
        return (t, False, HI, 0.3, HI, 0.3)
    if kind == "masked":
        return (t, False, HI, HI, HI, 0.3)
    raise ValueError(kind)


CASES = [
    ([(0, "cg")], [0], [(0, 600, "CG20")]),
    ([(0, "cg"), (300, "cg"), (700, "cg")], [0, 1, 0], [(0, 600, "CG20"), (700, 1300, "CG20")]),
    ([(0, "cg"), (300, "low"), (700, "cg")], [0, 1, 1],
     [(0, 600, "CG20"), (600, 900, "prolongation")]),
    ([(0, "cg"), (300, "low")], [0, 1], [(0, 600, "CG20")]),
    ([(0, "cg"), (300, "low"), (700, "low"), (1000, "cg")], [0, 1, 1, 0],
     [(0, 600, "CG20"), (600, 900, "prolongation"), (1000, 1600, "CG20")]),
    ([(0, "cg"), (300, "low"), (700, "low"), (800, "low"), (1000, "cg")], [0, 1, 1, 1, 1],
     [(0, 600, "CG20"), (600, 900, "prolongation"), (900, 1400, "prolongation")]),
    ([(0, "cg"), (300, "low"), (1000, "cg")], [0, 1, 0],
     [(0, 600, "CG20"), (600, 900, "prolongation"), (1000, 1600, "CG20")]),
    ([(0, "low"), (5, "low"), (10, "low")], [0, 0, 0], [(10, 610, "p10")]),
    ([(0, "calm"), (20, "masked"), (25, "near"), (30, "near")], [0, 0, 0, 0],
     [(30, 630, "danger_3km")]),
    ([(0, "cg"), (600, "low")], [0, 1], [(0, 600, "CG20"), (600, 1200, "p10")]),
    ([(0, "cg"), (0, "low"), (700, "calm")], [0, 1, 0],
     [(0, 600, "CG20"), (600, 600, "prolongation")]),
    ([(0, "cg"), (300, "low"), (3900, "calm")], [0, 1, 0],
     [(0, 600, "CG20"), (600, 900, "prolongation")]),
]


@pytest.mark.parametrize("rows,flags,segs", CASES)
def test_hand_traced(rows, flags, segs):
    got_flags, got_segs = run_rule_local([row(t, k) for t, k in rows], P)
    assert got_flags == flags
    assert got_segs == segs


def test_hold_above_gap_is_rejected():
    with pytest.raises(ValueError):
        AdaptiveParams(hold=4000, gap=3600)
