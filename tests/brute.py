"""Plain-Python versions of the normalisers, row by row, to test the Spark jobs against.

They follow the stated rules directly and are only fast enough for the small
test tables.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from decimal import Decimal

import regex

WS = r"[\s\p{Z}\uFEFF]"
KEY = regex.compile(r"(?<![A-Za-z0-9_])([A-Z][A-Z0-9]{1,9}-[0-9]+)(?![A-Za-z0-9_])")
EXPLICIT = regex.compile(
    r"(?i)(?:#" + WS + r"*task|task" + WS + r"*:|tarefa" + WS + r"*:)" + WS + r"*([A-Za-z][A-Za-z0-9]{1,9}-[0-9]+)"
)
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def task_key(text):
    if not text:
        return None
    found = set(KEY.findall(text))
    return found.pop() if len(found) == 1 else None


def explicit_key(text):
    if text is None:
        return None
    m = EXPLICIT.search(text)
    return m.group(1).upper() if m else None


def trim(text):
    return regex.sub(rf"^{WS}+|{WS}+$", "", text)


def iso(text):
    if not isinstance(text, str) or not text:
        return None
    try:
        v = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    if v.tzinfo is None:
        return None
    return v.astimezone(dt.timezone.utc)


def millis(v: dt.datetime) -> int:
    return (v - EPOCH) // dt.timedelta(milliseconds=1)


def parse_object(line):
    try:
        v = json.loads(line)
    except (ValueError, RecursionError):
        return None
    return v if isinstance(v, dict) else None


def project(cwd):
    if not isinstance(cwd, str) or not cwd:
        return None
    return cwd.rstrip("/").split("/")[-1] if cwd.rstrip("/") else ""


def _int(v):
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def _str(v):
    return v if isinstance(v, str) else None


def line_records(lines):
    """{(tid, line_no): record} for distinct lines parsing as objects, and file-ordered keys per transcript."""
    seen = {}
    for tid, no, line in lines:
        seen.setdefault((tid, no), line)
    recs = {}
    for key, line in seen.items():
        r = parse_object(line)
        if r is not None:
            recs[key] = r
    return recs


def latencies(recs):
    out = {}
    by_tid = {}
    for (tid, no) in recs:
        by_tid.setdefault(tid, []).append(no)
    for tid, nos in by_tid.items():
        prev_text = None
        for no in sorted(nos):
            r = recs[(tid, no)]
            text = r.get("timestamp")
            ts = iso(text)
            lat = None
            if prev_text is not None:
                p = iso(prev_text)
                if ts is not None and p is not None:
                    lat = max(0, millis(ts) - millis(p))
            out[(tid, no)] = (ts, lat)
            if isinstance(text, str) and text:
                prev_text = text
    return out


def _message(r):
    m = r.get("message")
    if not isinstance(m, dict):
        return None
    return m


def messages(recs, lat):
    rows = []
    for (tid, no), r in recs.items():
        m = _message(r)
        if m is None or m.get("role") != "assistant" or not isinstance(m.get("usage"), dict):
            continue
        u = m["usage"]
        content = m.get("content")
        tools = [b for b in content if isinstance(b, dict) and b.get("type") == "tool_use"] if isinstance(content, list) else []
        stu = u.get("server_tool_use") if isinstance(u.get("server_tool_use"), dict) else {}
        rows.append((
            tid, no, lat[(tid, no)][0], _str(r.get("sessionId")) or "unknown", _str(r.get("uuid")),
            _str(m.get("model")), project(r.get("cwd")), task_key(_str(r.get("gitBranch"))),
            _int(u.get("input_tokens")) or 0, _int(u.get("output_tokens")) or 0,
            _int(u.get("cache_read_input_tokens")) or 0, _int(u.get("cache_creation_input_tokens")) or 0,
            lat[(tid, no)][1], len(tools), [_str(b.get("name")) for b in tools],
            _int(stu.get("web_search_requests")) or 0, _int(stu.get("web_fetch_requests")) or 0,
            _str(m.get("stop_reason")), _str(u.get("service_tier")), _str(r.get("gitBranch")),
        ))
    return rows


def tool_uses(recs, lat):
    rows = []
    for (tid, no), r in recs.items():
        m = _message(r)
        if m is None or m.get("role") != "assistant" or not isinstance(m.get("usage"), dict):
            continue
        content = m.get("content")
        if not isinstance(content, list):
            continue
        blocks = [b for b in content if isinstance(b, dict) and b.get("type") == "tool_use"]
        uid = _str(r.get("uuid")) or "undefined"
        for i, b in enumerate(blocks):
            rows.append((tid, no, i, f"{uid}:t{i}", _str(b.get("name")), lat[(tid, no)][0],
                         _str(r.get("sessionId")) or "unknown", _str(m.get("model")), project(r.get("cwd")),
                         task_key(_str(r.get("gitBranch")))))
    return rows


def tool_errors(recs, lat):
    rows = []
    for (tid, no), r in recs.items():
        m = _message(r)
        if m is None or m.get("role") != "user" or not isinstance(m.get("content"), list):
            continue
        uid = _str(r.get("uuid")) or "undefined"
        for i, b in enumerate(m["content"]):
            if isinstance(b, dict) and b.get("type") == "tool_result" and b.get("is_error") is True:
                rows.append((tid, no, i, f"{uid}:e{i}", _str(b.get("tool_use_id")), lat[(tid, no)][0],
                             _str(r.get("sessionId")) or "unknown", project(r.get("cwd")),
                             task_key(_str(r.get("gitBranch")))))
    return rows


# --- hook payloads -------------------------------------------------------------


def distinct_payloads(rows):
    """rows: dicts of hook_payloads.  One per seq, session 'unknown' when missing."""
    out = {}
    for p in rows:
        if p["seq"] not in out:
            q = dict(p)
            q["session_id"] = q["session_id"] if q["session_id"] is not None else "unknown"
            out[p["seq"]] = q
    return list(out.values())


def start_task(p):
    if p["task_file"] is not None:
        t = trim(p["task_file"])
        k = task_key(t)
        if k is not None:
            return k, "file"
        if t:
            return regex.split(rf"{WS}+", t)[0], "file"
    k = task_key(p["branch"])
    return (k, "branch") if k is not None else (None, None)


def timeline(payloads):
    by_session = {}
    for p in payloads:
        if p["kind"] in ("session_start", "prompt"):
            by_session.setdefault(p["session_id"], []).append(p)
    rows = []
    for sid, ps in by_session.items():
        ps.sort(key=lambda p: (p["received_at"], p["seq"]))
        has_task = False
        applied = []
        for p in ps:
            if p["kind"] == "session_start":
                task, origin = start_task(p)
            else:
                task, origin = explicit_key(p["prompt"]), "explicit"
                if task is None:
                    task, origin = task_key(p["prompt"]), "prompt"
            if task is None:
                continue
            if origin == "explicit" or not has_task:
                applied.append((sid, task, origin, p["received_at"], p["seq"]))
                has_task = True
        for i, (s, t, o, at, seq) in enumerate(applied):
            nxt = applied[i + 1][3] if i + 1 < len(applied) else None
            rows.append((s, t, o, at, nxt, seq))
    return rows


def task_at(tl, session, at):
    best = None
    for s, t, o, vf, vt, seq in tl:
        if s == session and vf <= at and (vt is None or at < vt):
            if best is None or (vf, seq) > (best[0], best[1]):
                best = (vf, seq, t)
    return None if best is None else best[2]


# --- billing -------------------------------------------------------------------


def plain(d: Decimal | None) -> str:
    if d is None:
        return ""
    s = format(d, "f")
    if "." in s:
        s = s.rstrip("0").rstrip(".")
    return s


def fingerprint(e: dict) -> str:
    parts = [e.get("timestamp") or "", e.get("conversationId") or "", e.get("model") or "",
             e.get("userEmail") or "", plain(e.get("chargedCents"))]
    return "cursor:" + hashlib.sha1("|".join(parts).encode("utf-8")).hexdigest()[:24]
