"""The flattened log equals a reading of each message with Python's json module."""

from __future__ import annotations

import json

import pytest

from pitchside import jobs

from .conftest import table_dir


def _as_text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_flatten_matches_python_json(spark, folder):
    rows = jobs.flatten_network_log(spark, table_dir(folder)).collect()
    keys = {(r.capture_id, r.seq) for r in rows}
    assert len(keys) == len(rows)
    for r in rows:
        try:
            outer = json.loads(r.message)
        except ValueError:
            assert (r.method, r.request_id, r.response_url, r.params) == (None, None, None, None)
            continue
        inner = outer.get("message") or {}
        params = inner.get("params")
        assert r.method == inner.get("method")
        assert r.webview == _as_text(inner.get("webview"))
        want = None if params is None else {k: _as_text(v) for k, v in params.items()}
        assert (dict(r.params) if r.params is not None else None) == want
        assert r.request_id == _as_text((params or {}).get("requestId"))
        response = (params or {}).get("response")
        assert r.response_url == (_as_text(response.get("url")) if isinstance(response, dict) else None)
