"""Plain-Python statements of the feed's rules, used to check the Spark jobs row by row."""

from __future__ import annotations

import math
import re
import statistics

INT_TEXT = re.compile(r"[+-]?[0-9]+")
DOUBLE_TEXT = re.compile(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[dDfF]?|NaN|[+-]?Infinity")


def decode(value: bytes | None) -> str | None:
    return None if value is None else value.decode("utf-8", "replace")


def fields(line: str) -> list[str]:
    parts, quotes_ahead = [""], line.count('"')
    for char in line:
        quotes_ahead -= char == '"'
        if char == "," and quotes_ahead % 2 == 0:
            parts.append("")
        else:
            parts[-1] += char
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def to_int(text: str | None) -> int:
    if text is None or not INT_TEXT.fullmatch(text):
        return 0
    value = int(text)
    return value if -(2**31) <= value < 2**31 else 0


def to_double(text: str | None) -> float:
    if text is None:
        return 0.0
    t = text.strip("".join(chr(c) for c in range(0x21)))
    if not DOUBLE_TEXT.fullmatch(t):
        return 0.0
    if t.endswith("Infinity"):
        return -math.inf if t.startswith("-") else math.inf
    if t == "NaN":
        return math.nan
    return float(t.rstrip("dDfF"))


def parse(value: bytes | None):
    """('dropped', None) | ('rejected', fields) | ('parsed', station tuple)."""
    line = decode(value)
    if line is None or line == "":
        return "dropped", None
    f = fields(line)
    if len(f) < 6:
        return "rejected", f
    return "parsed", (to_int(f[0]), f[1], f[2], to_double(f[3]), to_double(f[4]), to_int(f[5]))


def positional_median(pairs: list[tuple[int, int]]) -> float | None:
    """pairs of (order key..., value) sorted; the feed's positional median of the last item."""
    ordered = sorted(pairs)
    n = len(ordered)
    if n < 2:
        return None
    h = n // 2
    if n % 2 == 0:
        return (ordered[h - 1][-1] + ordered[h][-1]) / 2.0
    return float(ordered[h - 1][-1])


def metrics(pairs: list[tuple[int, int]]) -> dict:
    """Metric row over (id, elevation) pairs."""
    values = [e for _, e in pairs]
    return {
        "row_count": len(values),
        "min_elevation": min(values),
        "max_elevation": max(values),
        "avg_elevation": sum(values) / len(values),
        "median": positional_median(pairs),
        "true_median": float(statistics.median(values)),
    }


def window_starts(epoch_us: int, length_s: int, slide_s: int) -> list[int]:
    """Start (in microseconds) of every window [s, s + length) containing the instant."""
    step = slide_s * 1_000_000
    last = epoch_us - epoch_us % step
    starts = []
    s = last
    while s > epoch_us - length_s * 1_000_000:
        starts.append(s)
        s -= step
    return starts


def same(a, b, tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if a == b:
        return True
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b
