"""Plain-Python versions of the decoding and forecasting rules, used as
independent oracles for the Spark jobs."""

import hashlib
import json
import math
from collections import defaultdict

from panelcast.schemas import MEASURE


def decode(value):
    """(entity, code, year, cases) of one payload, or None for invalid UTF-8."""
    if value is None:
        return (None, None, None, None)
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return (None, None, None, None)
    if not isinstance(obj, dict):
        return (None, None, None, None)
    entity = obj.get("Entity")
    if entity is not None and not isinstance(entity, str):
        entity = json.dumps(entity)
    code = obj.get("Code")
    if isinstance(code, float) and math.isnan(code):
        code = None
    elif code is not None and not isinstance(code, str):
        code = json.dumps(code)
    if code is not None:
        code = code.replace('"', "")
        if code in ("NaN", "nan", ""):
            code = None
    year = obj.get("Year")
    if not (isinstance(year, int) and not isinstance(year, bool) and -(2**31) <= year < 2**31):
        year = None
    m = obj.get(MEASURE)
    if isinstance(m, bool) or not isinstance(m, (int, float)) or (isinstance(m, float) and math.isnan(m)):
        m = None
    else:
        m = float(m)
    return (entity, code, year, m)


def reject_reason(value):
    if value is None:
        return "not_json"
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "skip"
    try:
        obj = json.loads(text)
    except ValueError:
        return "not_json"
    if not isinstance(obj, dict):
        return "not_json"
    if "Year" in obj and obj["Year"] is not None:
        y = obj["Year"]
        if not (isinstance(y, int) and not isinstance(y, bool) and -(2**31) <= y < 2**31):
            return "bad_field"
    if MEASURE in obj and obj[MEASURE] is not None:
        m = obj[MEASURE]
        if isinstance(m, bool) or not isinstance(m, (int, float)):
            return "bad_field"
    return None


def is_train(parts, x, seed=42, fraction=0.8):
    text = "|".join([str(seed)] + ["" if p is None else str(p) for p in parts] + [str(x)])
    h = int(hashlib.md5(text.encode("utf-8")).hexdigest()[:8], 16)
    return h / 4294967296.0 < fraction


def fit(rows, fraction=0.8, min_rows=2, target=2026, seed=42):
    """rows: (key tuple, x, y). Returns {key: (status, n_rows, n_train, slope, mean_x, mean_y, forecast)}."""
    groups = defaultdict(list)
    for key, x, y in rows:
        groups[key].append((x, y))
    out = {}
    for key, obs in groups.items():
        train = [
            (x, y) for x, y in obs
            if x is not None and y is not None and (fraction >= 1.0 or is_train(key, x, seed, fraction))
        ]
        if len(obs) < min_rows:
            out[key] = ("too_few_rows", len(obs), len(train), None, None, None, None)
            continue
        if not train:
            out[key] = ("empty_train", len(obs), 0, None, None, None, None)
            continue
        n = len(train)
        mx = sum(x for x, _ in train) / n
        my = sum(y for _, y in train) / n
        sxx = sum((x - mx) ** 2 for x, _ in train)
        sxy = sum((x - mx) * (y - my) for x, y in train)
        slope = sxy / sxx if sxx > 0 else 0.0
        pred = my + slope * (target - mx)
        out[key] = ("ok", len(obs), n, slope, mx, my, max(0.0, pred))
    return out
