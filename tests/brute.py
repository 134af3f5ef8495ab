"""Plain-Python versions of the text rules, to check the Spark jobs against."""

from __future__ import annotations

import json
import re
from collections import Counter

_CONTROL = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f"
# Unicode space separators except the no-break ones.
_BREAKING = " \u1680" + "".join(chr(c) for c in range(0x2000, 0x200B) if c != 0x2007) + "\u205f\u3000"
# No-break spaces and NEXT LINE.
_EXTRA = "\u00a0\u2007\u202f\u0085"
_TRAIL = re.compile(f"[{re.escape(_CONTROL + _BREAKING)}]+\\Z")
_RUN = re.compile(f"[{re.escape(_CONTROL + _BREAKING + _EXTRA)}]+")


def tokens(line: str, mode: str) -> list[str]:
    if mode == "space":
        return line.split(" ")
    if mode == "rtrim_space":
        return _TRAIL.sub("", line).split(" ")
    return [t for t in _RUN.split(line) if t]


def counts(lines, mode):
    c = Counter()
    for line in lines:
        c.update(tokens(line, mode))
    return c


def ranked(c: Counter, descending=True):
    key = (lambda kv: (-kv[1], kv[0].encode("utf-8"))) if descending else \
        (lambda kv: (kv[1], kv[0].encode("utf-8")))
    return [(w, n, i) for i, (w, n) in enumerate(sorted(c.items(), key=key), start=1)]


def file_texts(rows):
    by_source = {}
    for r in sorted(rows, key=lambda r: (r["source"], r["line_no"])):
        by_source.setdefault(r["source"], []).append(r["line"])
    return {s: "".join(line + "\n" for line in lines) for s, lines in by_source.items()}


def effective_lexicon(rows):
    lex = {}
    for r in rows:
        lex[r["word"]] = max(lex.get(r["word"], -2), r["polarity"])
    return lex


def _number(x):
    return float(x) if isinstance(x, (int, float)) and not isinstance(x, bool) else None


def decode(value: bytes | None) -> dict:
    """The sensor decoding rule in plain Python: envelope, then payload."""
    out = {"is_object": False, "payload_is_object": False, "payload": None, "correlation_id": None,
           "created_at": None, "schema_version": None, "sensor_id": None, "modality": None,
           "unit": None, "temporal_aspect": None}
    if value is None:
        return out
    try:
        env = json.loads(value.decode("utf-8"))
    except ValueError:
        return out
    if not isinstance(env, dict):
        return out
    out["is_object"] = True
    cid = env.get("correlation_id")
    out["correlation_id"] = cid if isinstance(cid, str) else None
    out["created_at"] = _number(env.get("created_at"))
    ver = env.get("schema_version")
    out["schema_version"] = ver if isinstance(ver, int) and not isinstance(ver, bool) else None
    raw = env.get("payload")
    payload = None
    if isinstance(raw, str):
        out["payload"] = raw
        try:
            payload = json.loads(raw)
        except ValueError:
            payload = None
    elif isinstance(raw, dict):
        out["payload"] = json.dumps(raw)
        payload = raw
    if not isinstance(payload, dict):
        return out
    out["payload_is_object"] = True
    sid = payload.get("sensor_id")
    if isinstance(sid, str):
        out["sensor_id"] = sid
    elif isinstance(sid, int) and not isinstance(sid, bool):
        out["sensor_id"] = str(sid)
    out["modality"] = _number(payload.get("modality"))
    for field in ("unit", "temporal_aspect"):
        v = payload.get(field)
        out[field] = v if isinstance(v, str) else None
    return out


def violations(d: dict) -> list[str]:
    if not (d["is_object"] and d["payload_is_object"]):
        return ["unparseable"]
    codes = []
    if d["sensor_id"] not in {"1", "2", "3", "4", "5", "6"}:
        codes.append("sensor_id")
    if d["modality"] is None or not -600 <= d["modality"] <= 600:
        codes.append("modality")
    if d["unit"] is None:
        codes.append("unit")
    if d["temporal_aspect"] not in {"real_time", "edge_prediction"}:
        codes.append("temporal_aspect")
    return codes
