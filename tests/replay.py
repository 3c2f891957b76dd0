"""A plain-Python replay of the ingest rules, one file at a time.

Slow and obviously sequential on purpose: it is the yardstick for the
distributed jobs on small tables.
"""

from __future__ import annotations

import datetime as dt
import re

import pyarrow.parquet as pq

_DIGITS8 = re.compile(r"[0-9]{8}")
_INT = re.compile(r"[+-]?[0-9]+")


def load(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def parse_date(text: str):
    if not _DIGITS8.fullmatch(text) or text[:4] == "0000":
        return None
    try:
        return dt.date(int(text[:4]), int(text[4:6]), int(text[6:]))
    except ValueError:
        return None


def parse_int(text: str):
    t = text.strip()
    if not _INT.fullmatch(t):
        return None
    v = int(t)
    return v if -(2**31) <= v <= 2**31 - 1 else None


def judge_file(station: str, lines: list[tuple[int, str]], store: set):
    """(status, records) of one file against the station-days in ``store``."""
    records = []
    for _, line in sorted(lines):
        parts = line.strip().split("\t")
        if len(parts) != 4:
            continue
        day = parse_date(parts[0])
        values = [parse_int(p) for p in parts[1:]]
        if day is None or any(v is None for v in values):
            return "parse_error", []
        records.append((station, day, *[None if v == -9999 else v for v in values]))
    days = [r[1] for r in records]
    if len(set(days)) != len(days) or any((station, d) in store for d in days):
        return "duplicate_key", []
    return "loaded", records


def discovered(files: list[dict]) -> list[dict]:
    return [f for f in files if "/" not in f["path"] and f["path"].endswith(".txt")]


def lines_by_file(lines: list[dict]) -> dict:
    out: dict = {}
    for r in lines:
        out.setdefault((r["batch_id"], r["path"]), []).append((r["line_no"], r["line"]))
    return out


def replay(tables_dir: str, order: str = "batch", store_rows: list[dict] | None = None, without: int | None = None):
    """Outcomes {(batch_id, path): (station, status, n)} and the final records; batch ``without`` never arrives."""
    batches = load(tables_dir, "landing_batches")
    files = [f for f in discovered(load(tables_dir, "landing_files")) if f["batch_id"] != without]
    by_file = lines_by_file(load(tables_dir, "landing_lines"))
    rows = load(tables_dir, "stored_records") if store_rows is None else store_rows
    store = {(r["station_id"], r["date"]) for r in rows}
    records = [tuple(r[c] for c in ("station_id", "date", "max_temp", "min_temp", "precipitation")) for r in rows]
    if order == "batch":
        rank = {b["batch_id"]: (b["opened_at"], b["batch_id"]) for b in batches}
        groups: dict = {}
        for f in files:
            groups.setdefault(rank[f["batch_id"]], []).append(f)
        sequence = [groups[k] for k in sorted(groups)]
    else:
        sequence = [[f] for f in sorted(files, key=lambda f: (f["landed_at"], f["batch_id"], f["path"]))]
    outcomes = {}
    for group in sequence:
        added = []
        for f in group:
            station = f["path"][:-4]
            status, recs = judge_file(station, by_file.get((f["batch_id"], f["path"]), []), store)
            outcomes[(f["batch_id"], f["path"])] = (station, status, len(recs))
            added.extend(recs)
        for r in added:
            store.add((r[0], r[1]))
        records.extend(added)
    return outcomes, records
