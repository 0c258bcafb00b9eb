"""A plain-Python statement of candle-line validation and flattening.

Tests compare the Spark expressions with this brute-force version line by
line. It follows the rules as written, one document at a time, with Python's
json module.
"""

from __future__ import annotations

import json
import math

GRANULARITIES = set("S5 S10 S15 S30 M1 M2 M4 M5 M10 M15 M30 H1 H2 H3 H4 H6 H8 H12 D W M".split())
DOC_KEYS = {"instrument", "granularity", "candles"}
CANDLE_KEYS = {"complete", "volume", "time", "bid", "ask", "mid"}
PRICE_KEYS = ["o", "h", "l", "c"]


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def _is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _price_text(v):
    if v is None:
        return ""
    if isinstance(v, str):
        return v
    return json.dumps(v)


def _numeric(text):
    try:
        float(text.strip())
        return text.strip() != "" and "_" not in text
    except ValueError:
        return False


def _side_texts(side):
    if not isinstance(side, dict):
        return None
    return {k: _price_text(side.get(k)) for k in PRICE_KEYS}


def chosen_side(candle):
    for name in ("ask", "bid", "mid"):
        texts = _side_texts(candle.get(name))
        if texts is not None and any(texts[k] != "" for k in PRICE_KEYS):
            return name, texts
    return "", None


def error_of(line):
    """The first error kind that applies to a line, or None."""
    try:
        doc = json.loads(line, object_pairs_hook=_no_duplicates, parse_constant=lambda c: float(c))
    except (ValueError, TypeError):
        return "malformed"
    if not isinstance(doc, dict):
        return "malformed"
    kinds = set()
    if set(doc) - DOC_KEYS:
        kinds.add("unknown_field")
    for k in ("instrument", "granularity"):
        if k in doc:
            if doc[k] is None:
                kinds.add("null_field")
            elif isinstance(doc[k], (dict, list)):
                kinds.add("malformed")
    candles = doc.get("candles", [])
    if "candles" in doc and candles is None:
        kinds.add("null_field")
        candles = []
    elif not isinstance(candles, list):
        kinds.add("malformed")
        candles = []
    for c in candles:
        if c is None:
            kinds.add("null_field")
            continue
        if not isinstance(c, dict):
            kinds.add("malformed")
            continue
        if set(c) - CANDLE_KEYS:
            kinds.add("unknown_field")
        if "time" in c:
            if c["time"] is None:
                kinds.add("null_field")
            elif isinstance(c["time"], (dict, list)):
                kinds.add("malformed")
        if "volume" in c:
            v = c["volume"]
            if v is None:
                kinds.add("null_field")
            elif _is_int(v) and -(2**31) <= v < 2**31:
                pass
            elif isinstance(v, str) and v.isascii() and v.isdigit() and int(v) < 2**31:
                pass
            else:
                kinds.add("malformed")
        if "complete" in c:
            if c["complete"] is None:
                kinds.add("null_field")
            elif not isinstance(c["complete"], bool):
                kinds.add("malformed")
        for s in ("ask", "bid", "mid"):
            if s not in c or c[s] is None:
                continue
            side = c[s]
            if not isinstance(side, dict):
                kinds.add("malformed")
                continue
            if set(side) - set(PRICE_KEYS):
                kinds.add("unknown_field")
            for k in PRICE_KEYS:
                if k in side:
                    p = side[k]
                    if p is None:
                        kinds.add("null_field")
                    elif not (isinstance(p, str) or _is_number(p)):
                        kinds.add("malformed")
        name, texts = chosen_side(c)
        if texts is not None and not all(_numeric(texts[k]) for k in PRICE_KEYS):
            kinds.add("bad_price")
    g = doc.get("granularity")
    if isinstance(g, str) and g not in GRANULARITIES:
        kinds.add("bad_granularity")
    for kind in ("malformed", "unknown_field", "null_field", "bad_granularity", "bad_price"):
        if kind in kinds:
            return kind
    return None


def flat_rows(line):
    """Flat candles of a valid line: (instrument, time, granularity, type, volume, complete, o, h, l, c)."""
    doc = json.loads(line)
    out = []
    for c in doc.get("candles") or []:
        name, texts = chosen_side(c)
        prices = [float(texts[k]) for k in PRICE_KEYS] if texts else [0.0] * 4
        volume = c.get("volume", 0)
        out.append(
            (
                doc.get("instrument", ""), c.get("time", ""), doc.get("granularity", "S5"), name,
                int(volume), bool(c.get("complete", False)), *prices,
            )
        )
    return out


def is_finite(x):
    return not (math.isnan(x) or math.isinf(x))
