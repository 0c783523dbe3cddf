"""Plain-Python statements of sequential rules, used to check the Spark jobs."""

from __future__ import annotations

import pandas as pd


def rising_alarms(pdf: pd.DataFrame, hold_us: int = 10_000_000) -> set:
    """Alarms (id, due_us, armed_seq) by replaying each sensor's readings one by one."""
    pdf = pdf.drop_duplicates("seq").copy()
    pdf["t"] = pdf["arrival"].astype("int64") // 1000 if str(pdf["arrival"].dtype).startswith("datetime64[ns") else pdf["arrival"]
    horizon = pdf["t"].max()  # readings without a level still move the clock
    pdf = pdf[pdf["vc"].notna()]
    out = set()
    for key, g in pdf.sort_values(["t", "seq"]).groupby("id", sort=False):
        prev = None
        armed = None
        for t, vc, s in zip(g["t"], g["vc"], g["seq"]):
            if armed is not None and armed[0] <= t:
                out.add((key, int(armed[0]), int(armed[1])))
                armed = None
            if prev is None or vc > prev:
                if armed is None:
                    armed = (t + hold_us, s)
            else:
                armed = None
            prev = vc
        if armed is not None and armed[0] <= horizon:
            out.add((key, int(armed[0]), int(armed[1])))
    return out


def skip_past_last(matches, position) -> set:
    """Greedy skip-past-last over matches (id, seqs): visit by (last, first) position, keep non-overlapping."""
    by_key = {}
    for key, seqs in matches:
        by_key.setdefault(key, []).append(tuple(seqs))
    kept = set()
    for key, ms in by_key.items():
        ms.sort(key=lambda s: (position[s[-1]], position[s[0]]))
        last = None
        for s in ms:
            if last is None or position[s[0]] > last:
                kept.add((key, s))
                last = position[s[-1]]
    return kept
