"""Batch-file readers against a plain-Python statement of the same rules."""

from __future__ import annotations

import csv
import json
import math
import re

import pytest

from txnflow.schema import RECORD_FIELDS, TEXT_FIELDS
from txnflow.sources import files

AMOUNT_RE = re.compile(r"[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))")
COUNT_RE = re.compile(r"[+-]?\d+")
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def _int32(v):
    return v if INT_MIN <= v <= INT_MAX else None


def _amount(v):
    if v is None:
        return True, None
    if isinstance(v, bool):
        return False, None
    if isinstance(v, (int, float)):
        return True, float(v)
    if isinstance(v, str) and AMOUNT_RE.fullmatch(v):
        return True, float(v)
    return False, None


def _count(v):
    if v is None:
        return True, None
    if isinstance(v, bool):
        return False, None
    if isinstance(v, int):
        out = _int32(v)
        return out is not None, out
    if isinstance(v, float):
        if math.isnan(v) or math.isinf(v):
            return False, None
        out = _int32(int(v))
        return out is not None, out
    if isinstance(v, str) and COUNT_RE.fullmatch(v):
        out = _int32(int(v))
        return out is not None, out
    return False, None


def _blank(line: str) -> bool:
    return line.strip() == ""


def expected_jsonl(rows):
    out = {}
    for r in rows:
        if r.file_format != "jsonl" or _blank(r.line):
            continue
        try:
            obj = json.loads(r.line)
        except ValueError:
            out[(r.file_name, r.line_no)] = ("not_json", None)
            continue
        if not isinstance(obj, dict):
            out[(r.file_name, r.line_no)] = ("not_object", None)
            continue
        missing = sorted(k for k in RECORD_FIELDS if k not in obj)
        if missing:
            out[(r.file_name, r.line_no)] = ("missing_keys", None)
            continue
        ok_a, amount = _amount(obj["amount"])
        ok_c, count = _count(obj["item_count"])
        if not (ok_a and ok_c):
            out[(r.file_name, r.line_no)] = ("bad_type", None)
            continue
        fields = {}
        for f in TEXT_FIELDS:
            v = obj[f]
            fields[f] = v if (v is None or isinstance(v, str)) else "<json>"
        fields["amount"], fields["item_count"] = amount, count
        out[(r.file_name, r.line_no)] = (None, fields)
    return out


def expected_csv(rows):
    by_file: dict[str, dict[int, str]] = {}
    for r in rows:
        if r.file_format == "csv":
            by_file.setdefault(r.file_name, {})[r.line_no] = r.line
    out = {}
    for name, lines in by_file.items():
        header = next(csv.reader([lines[1]])) if 1 in lines else []
        missing = sorted(f for f in RECORD_FIELDS if f not in header)
        for no, line in lines.items():
            if no == 1 or _blank(line):
                continue
            if missing:
                out[(name, no)] = ("missing_keys", None)
                continue
            cells = next(csv.reader([line]))
            rec = {}
            for i, h in enumerate(header):
                rec[h] = cells[i] if i < len(cells) else None
            a, c = rec["amount"], rec["item_count"]
            if a is None or not AMOUNT_RE.fullmatch(a) or c is None or not COUNT_RE.fullmatch(c) or _int32(int(c)) is None:
                out[(name, no)] = ("bad_type", None)
                continue
            fields = {f: rec[f] for f in TEXT_FIELDS}
            fields["amount"], fields["item_count"] = float(a), int(c)
            out[(name, no)] = (None, fields)
    return out


def _same_value(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def _compare(got_rows, expected):
    got = {(r.file_name, r.line_no): r for r in got_rows}
    assert set(got) == set(expected)
    for key, (reason, fields) in expected.items():
        g = got[key]
        assert g.reason == reason, (key, g.reason, reason)
        if fields:
            for f, v in fields.items():
                if v != "<json>":
                    assert _same_value(getattr(g, f), v), (key, f, getattr(g, f), v)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_jsonl_rules(spark, request, which):
    path = request.getfixturevalue(which)
    fl = spark.read.parquet(f"{path}/file_lines.parquet")
    _compare(files.jsonl_checked(fl).collect(), expected_jsonl(fl.collect()))


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_csv_rules(spark, request, which):
    path = request.getfixturevalue(which)
    fl = spark.read.parquet(f"{path}/file_lines.parquet")
    _compare(files.csv_checked(fl).collect(), expected_csv(fl.collect()))


def expected_rest(rows):
    """(accepted {(pull, element): fields}, rejects {(ref, position): reason}) by the REST rules."""
    accepted, rejects = {}, {}
    for r in rows:
        if r.http_status != 200:
            rejects[(str(r.pull_id), None)] = "http_error"
            continue
        try:
            body = json.loads(r.body)
        except ValueError:
            body = None
        if isinstance(body, dict) and isinstance(body.get("data"), list):
            elements = body["data"]
        elif isinstance(body, list):
            elements = body
        else:
            rejects[(str(r.pull_id), None)] = "bad_envelope"
            continue
        for i, el in enumerate(elements, start=1):
            if not isinstance(el, dict):
                continue
            if any(k not in el for k in RECORD_FIELDS):
                rejects[(str(r.pull_id), i)] = "missing_keys"
                continue
            ok_a, amount = _amount(el["amount"])
            ok_c, count = _count(el["item_count"])
            if not (ok_a and ok_c):
                rejects[(str(r.pull_id), i)] = "bad_type"
                continue
            fields = {f: (el[f] if el[f] is None or isinstance(el[f], str) else "<json>") for f in TEXT_FIELDS}
            fields["amount"], fields["item_count"] = amount, count
            accepted[(r.pull_id, i)] = fields
    return accepted, rejects


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_rest_rules(spark, request, which):
    from txnflow.sources import rest

    path = request.getfixturevalue(which)
    pulls = spark.read.parquet(f"{path}/rest_pulls.parquet")
    accepted, rejects = expected_rest(pulls.collect())
    got = {(r.pull_id, r.element_no): r for r in rest.rest_source(pulls).collect()}
    assert set(got) == set(accepted)
    for key, fields in accepted.items():
        for f, v in fields.items():
            if v != "<json>":
                assert _same_value(getattr(got[key], f), v), (key, f)
    got_rejects = {(r.ref, r.position): r.reason for r in rest.rest_rejects(pulls).collect()}
    assert got_rejects == rejects
