"""A plain-Python reading of change messages, shared by the plain-reading tests."""

from __future__ import annotations

from test_cdc_plain import fits, plain_parse, strict_json


def plain_events(values):
    """Keyed, de-duplicated events: op, key, ts (ms), log position, after image."""
    seen, out = set(), []
    for text in values:
        op, ts, after, before = plain_parse(text)
        if op is None and after is None and before is None:
            continue
        doc = strict_json(text)
        src = doc["payload"].get("source") if isinstance(doc["payload"].get("source"), dict) else {}
        commit = src.get("commit_lsn") if isinstance(src.get("commit_lsn"), str) else None
        change = src.get("change_lsn") if isinstance(src.get("change_lsn"), str) else None
        serial = src.get("event_serial_no") if fits(src.get("event_serial_no"), "bigint") else None
        img = before if op == "d" else after
        if img is None or img["sinMachID"] is None or img["sinAnalogID"] is None:
            continue
        key = (img["sinMachID"], img["sinAnalogID"])
        ident = (key, ts, commit, change, serial)
        if ident in seen:
            continue
        seen.add(ident)
        out.append({"op": op, "key": key, "ts": ts, "commit": commit, "change": change, "serial": serial,
                    "after": after or {}, "before": before})
    return out
