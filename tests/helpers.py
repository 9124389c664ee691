import math
from datetime import datetime, timedelta

EVENT_SCHEMA = ("subject_id long, time timestamp_ntz, code string, numeric_value double, text_value string, "
                "hadm_id long, insurance string, language string, marital_status string, race string")

ORIGIN = datetime(2131, 1, 1)


def day(x):
    return ORIGIN + timedelta(days=x)


# One event row of a made-up patient; tests build their logs from these.
def ev(subject, t, code, hadm=None, value=None, text=None, insurance=None, language=None, marital=None, race=None):
    return (subject, t, code, value, text, hadm, insurance, language, marital, race)


def close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if isinstance(b, float) and math.isnan(b):
        return a is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def rows_match(left, right, key, tol=1e-9):
    """Compare two lists of dicts by key; returns list of differences."""
    lk = {tuple(r[k] for k in key): r for r in left}
    rk = {tuple(r[k] for k in key): r for r in right}
    diffs = []
    if set(lk) != set(rk):
        diffs.append(("keys", sorted(set(lk) ^ set(rk), key=str)[:5]))
    for k in set(lk) & set(rk):
        for c in lk[k]:
            if c in rk[k] and not close(lk[k][c], rk[k][c], tol):
                diffs.append((k, c, lk[k][c], rk[k][c]))
    return diffs
