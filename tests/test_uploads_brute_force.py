"""Upload parsing, typing and naming against plain-Python versions of the same rules.

The readers here walk each text character by character; they are slow and
simple on purpose, and serve only as the reference for the Spark expressions.
"""

from __future__ import annotations

import datetime as dt
import re

import pytest

from tableprofile.plans import ingest
from tableprofile.sources.csv import parse_bodies, scan_fields


def read_records(text: str) -> list[list[str | None]]:
    """Records of a CSV text: comma separator, quotes with doubled or backslash escapes."""
    if text.startswith("﻿"):
        text = text[1:]
    records, fields, field = [], [], []
    state, raw_len, i, n = "start", 0, 0, len(text)

    def end_field():
        value = "".join(field)
        fields.append(value if value != "" else None)
        field.clear()

    while i < n:
        ch = text[i]
        if state == "quoted":
            if ch == "\\" and i + 1 < n:
                field.append('"' if text[i + 1] == '"' else ch + text[i + 1])
                i += 2
                raw_len += 2
                continue
            if ch == '"':
                if i + 1 < n and text[i + 1] == '"':
                    field.append('"')
                    i += 2
                    raw_len += 2
                    continue
                state = "after"
                i += 1
                raw_len += 1
                continue
            field.append(ch)
            i += 1
            raw_len += 1
            continue
        if ch == "\n":
            if state in ("plain", "after") and field and field[-1] == "\r":
                field.pop()
                raw_len -= 1
            end_field()
            if raw_len > 0:
                records.append(fields)
            fields, state, raw_len = [], "start", 0
            i += 1
            continue
        raw_len += 1
        if ch == ",":
            end_field()
            state = "start"
        elif ch == '"' and state == "start":
            state = "quoted"
        else:
            field.append(ch)
            if state == "start":
                state = "plain"
        i += 1
    if raw_len > 0:
        if field and field[-1] == "\r" and state in ("plain", "after"):
            field.pop()
            raw_len -= 1
        end_field()
        if raw_len > 0:
            records.append(fields)
    # A lone CR line is blank too.
    return [r for r in records if not (len(r) == 1 and r[0] == "\r")]


def kind(v: str | None):
    if v is None:
        return None
    if re.fullmatch(r"[+-]?[0-9]+", v):
        x = int(v)
        digits = len(v.lstrip("+-"))
        if -2**31 <= x < 2**31:
            return ("int", 0)
        if -2**63 <= x < 2**63:
            return ("bigint", 0)
        return ("decimal", digits) if digits <= 38 else ("double", 0)
    if re.fullmatch(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?(?:NaN|Infinity)|-?Inf", v):
        return ("double", 0)
    if v.lower() in ("true", "false"):
        return ("boolean", 0)
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        try:
            dt.date.fromisoformat(v)
            return ("date", 0)
        except ValueError:
            pass
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", v):
        try:
            dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
            return ("timestamp", 0)
        except ValueError:
            pass
    return ("string", 0)


def column_type(values):
    kinds = [kind(v) for v in values if v is not None]
    names = {k for k, _ in kinds}
    if not names or "string" in names:
        return "string"
    if names <= {"int", "bigint", "decimal", "double"}:
        if "double" in names:
            return "double"
        if "decimal" in names:
            return f"decimal({max(len(v.lstrip('+-')) for v in values if v is not None and re.fullmatch(r'[+-]?[0-9]+', v))},0)"
        return "bigint" if "bigint" in names else "int"
    if names == {"boolean"}:
        return "boolean"
    if names <= {"date", "timestamp"}:
        return "timestamp" if "timestamp" in names else "date"
    return "string"


def clean(name: str, pos: int) -> str:
    if name[:1].isdecimal():
        name = "_" + name
    out, run = [], False
    for ch in name:
        if ch.isalpha() or ch.isdecimal():
            out.append(ch)
            run = False
        elif not run:
            out.append("_")
            run = True
    s = "".join(out)
    if s.endswith("_"):
        s = s[:-1]
    return s or f"_c{pos}"


def dedupe(names):
    final, seen = [], {}
    for n in names:
        low = n.lower()
        seen[low] = seen.get(low, 0) + 1
        taken = {f.lower() for f in final}
        if seen[low] == 1 and low not in taken:
            final.append(n)
            continue
        k = max(seen[low], 2)
        while f"{n}_{k}".lower() in taken:
            k += 1
        final.append(f"{n}_{k}")
    return final


def raw_names(header):
    lowered = [h.lower() for h in header if h is not None]
    return [f"_c{i}" if h is None else (h + str(i) if lowered.count(h.lower()) > 1 else h)
            for i, h in enumerate(header)]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_uploads_against_plain_python(spark, data_dir, dataset):
    files = spark.read.parquet(str(data_dir / dataset / "csv_files.parquet"))
    bodies = {r["upload_id"]: r["body"] for r in files.collect()}
    parsed = {r["upload_id"]: r for r in ingest.parse_uploads(files).collect()}
    scanned = {}
    for r in scan_fields(parse_bodies(files)).collect():
        scanned.setdefault(r["upload_id"], {}).setdefault(r["record_no"], {})[r["field_pos"]] = r["value"]
    for uid, body in bodies.items():
        records = read_records(body)
        p = parsed[uid]
        if not records:
            assert p["header"] is None, uid
            continue
        header, data = records[0], records[1:]
        assert p["header"] == header, uid
        width = len(header)
        padded = [[r[i] if i < len(r) else None for i in range(width)] for r in data]
        got = scanned.get(uid, {})
        assert [[got[k][i] for i in range(width)] for k in sorted(got)] == padded, uid
        assert p["raw_names"] == raw_names(header), uid
        cleaned = [clean(n, i) for i, n in enumerate(raw_names(header))]
        assert p["clean_names"] == cleaned, uid
        assert p["names"] == dedupe(cleaned), uid
        assert p["types"] == [column_type([r[i] for r in padded]) for i in range(width)], uid


def test_ragged_counts_against_plain_python(spark, data_dir):
    files = spark.read.parquet(str(data_dir / "odd" / "csv_files.parquet"))
    got = {r["upload_id"]: tuple(r)[1:] for r in ingest.ragged_records(ingest.parse_uploads(files)).collect()}
    for r in files.collect():
        records = read_records(r["body"])
        if not records:
            assert r["upload_id"] not in got
            continue
        width, data = len(records[0]), records[1:]
        assert got[r["upload_id"]] == (width, len(data), sum(len(x) < width for x in data),
                                       sum(len(x) > width for x in data))


def test_profile_drift_against_plain_python(spark, data_dir):
    files = spark.read.parquet(str(data_dir / "odd" / "csv_files.parquet"))
    meta = files.select("upload_id", "file_name", "uploaded_at", "body").collect()
    with_header = [r for r in meta if read_records(r["body"])]
    by_name = {}
    for r in sorted(with_header, key=lambda r: (r["uploaded_at"], r["upload_id"])):
        by_name.setdefault(r["file_name"], []).append(r["upload_id"])
    prof = {}
    for r in ingest.profile_uploads(ingest.parse_uploads(files)).collect():
        prof.setdefault(r["upload_id"], {})[r["column_name"]] = (
            r["spark_type"], r["graph_type"], r["distinct_count"], r["row_count"])
    want = set()
    for name, ids in by_name.items():
        if len(ids) < 2:
            continue
        prev, cur = ids[-2], ids[-1]
        p, c = prof.get(prev, {}), prof.get(cur, {})
        for col in set(p) | set(c):
            a, b = p.get(col), c.get(col)
            if a is None:
                status = "added"
            elif b is None:
                status = "removed"
            elif a[:3] != b[:3]:
                status = "changed"
            else:
                status = "same"
            a, b = a or (None,) * 4, b or (None,) * 4
            want.add((name, col, prev, cur, status, a[0], b[0], a[1], b[1], a[2], b[2], a[3], b[3]))
    got = {tuple(r) for r in ingest.profile_drift(files).collect()}
    assert got == want
