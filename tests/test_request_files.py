"""Request files are read once, whole lines to the last microsecond, damaged ones as they stand."""

from __future__ import annotations

import datetime as dt
import json

from haat.sources.request_files import damaged_lines, loaded_requests, take_in


def test_files_are_taken_in_once_across_restarts(spark, tmp_path):
    """Made-up log lines, some cut short or otherwise damaged."""
    def line(request_id, **values):
        return json.dumps({"request_id": request_id, "received_at": "2026-01-02T03:04:05.000006Z", "ts": "2026-01-02T03:04:05.123456Z",
                           "client": "x", "actor_id": None, "method": "PUT", "path": "/p", "body": None} | values, ensure_ascii=False)

    big = 2**62 + 1
    days = [[line(big, body='{"name": "চাল"\n'), line(2, body=""), line(big, body='{"name": "চাল"\n'), line(3)[:60], ""],
            [line(2, body=""), line(4, extra=[1]), "[1]", line("five"), line(6, client=None), '{"request_id": 7}']]
    out, found = str(tmp_path / "out"), []
    for number, lines in enumerate(days):
        (tmp_path / "landing" / f"day {number}").mkdir(parents=True)
        (tmp_path / "landing" / f"day {number}" / "part.json").write_text("\n".join(lines) + "\n", encoding="utf-8")
        for _ in range(2):  # the second call finds nothing new
            take_in(spark, str(tmp_path / "landing"), out)
        found.append({r["request_id"]: r for r in loaded_requests(spark, out).collect()})
    assert [set(rows) for rows in found] == [{big, 2}, {big, 2, 4}]
    assert found[1][big]["body"] == '{"name": "চাল"\n' and found[1][2]["body"] == "" and found[1][4]["body"] is None
    assert found[1][2]["ts"].astimezone(dt.timezone.utc) == dt.datetime(2026, 1, 2, 3, 4, 5, 123456, dt.timezone.utc)
    bad = damaged_lines(spark, out).collect()
    assert sorted(r["line"] for r in bad) == sorted([*days[0][3:], *days[1][2:]])
    assert all("part.json" in r["file"] for r in bad)
