"""The JSON-line loaders on the landed dirty lines agree with a plain-Python model of the rules."""

import json
import re

import pytest

from eventide.sources.json_lines import TRANSACTION_FIELDS, USER_FIELDS, parse_keyed_lines

LONG = (-(2 ** 63), 2 ** 63 - 1)


def _reject_constant(name):
    raise ValueError(name)


def _strict_object(text):
    def no_duplicates(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("duplicate key")
        return dict(pairs)
    return json.loads(text, parse_constant=_reject_constant, object_pairs_hook=no_duplicates)


def _is_long(v):
    return isinstance(v, int) and not isinstance(v, bool) and LONG[0] <= v <= LONG[1]


def _fits(value, kind):
    if kind.startswith("?"):
        if value is None:
            return True
        base = kind[1:]
        return isinstance(value, dict) and list(value) == [base] and _fits(value[base], base)
    if kind == "long":
        return _is_long(value)
    if kind == "number":
        return (isinstance(value, (int, float)) and not isinstance(value, bool)
                and (not isinstance(value, int) or abs(value) < 10 ** 38))
    if kind == "boolean":
        return isinstance(value, bool)
    return isinstance(value, str)


def model_reason(line, fields):
    text = line[:-1] if line.endswith("\r") else line
    if text == "":
        return "blank"
    if ":" not in text:
        return "no_separator"
    key, rest = text.split(":", 1)
    key = key.strip(" ")
    if not re.fullmatch(r"-?[0-9]+", key) or not LONG[0] <= int(key) <= LONG[1]:
        return "bad_key"
    try:
        obj = _strict_object(rest)
    except ValueError:
        return "bad_json"
    if not isinstance(obj, dict):
        return "bad_json"
    for name, _, kind in fields:
        if name not in obj or not _fits(obj[name], kind):
            return "schema_mismatch"
    return None


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_loaders_agree_with_model(spark, data_root, folder):
    lines = spark.read.parquet(f"{data_root}/{folder}/json_lines.parquet")
    for prefix, fields in (("users-", USER_FIELDS), ("transactions-", TRANSACTION_FIELDS)):
        part = lines.where(lines.source_file.startswith(prefix))
        got = {(r.source_file, r.line_no): r.reason for r in parse_keyed_lines(part, fields).collect()}
        want = {(r.source_file, r.line_no): model_reason(r.line, fields) for r in part.collect()}
        diffs = {k: (got[k], want[k]) for k in want if got[k] != want[k]}
        assert not diffs, list(diffs.items())[:5]
