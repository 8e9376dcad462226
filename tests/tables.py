"""Small tables built inside tests, written as Parquet the way the jobs read them."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 11, 1, tzinfo=UTC)

CORPUS_LINES = pa.schema([
    ("line_id", pa.int64()), ("file_id", pa.int64()), ("line_no", pa.int32()), ("value", pa.string()),
    ("written_at", pa.timestamp("us", tz="UTC")), ("read_at", pa.timestamp("us", tz="UTC"))])
CORPUS_FILES = pa.schema([
    ("file_id", pa.int64()), ("corpus", pa.string()), ("path", pa.string()), ("byte_size", pa.int64()),
    ("encoding", pa.string()), ("line_ending", pa.string()), ("lang_hint", pa.string()),
    ("added_at", pa.timestamp("us", tz="UTC"))])
COUNT_FILE_LINES = pa.schema([
    ("rec_id", pa.int64()), ("run_id", pa.int64()), ("dir_kind", pa.string()), ("part_file", pa.string()),
    ("line_no", pa.int32()), ("value", pa.string())])
MODEL_RUNS = pa.schema([
    ("run_id", pa.int64()), ("kind", pa.string()), ("submitted_at", pa.timestamp("us", tz="UTC")),
    ("in_dir", pa.string()), ("count_dir", pa.string()), ("prob_dir", pa.string()),
    ("final_dir", pa.string()), ("result_dir", pa.string()), ("prefix", pa.string()),
    ("status", pa.string())])
PREFIX_REQUESTS = pa.schema([
    ("request_id", pa.int64()), ("requested_at", pa.timestamp("us", tz="UTC")), ("count_run_id", pa.int64()),
    ("prefix", pa.string()), ("requested_by", pa.string())])

SCHEMAS = {"corpus_lines": CORPUS_LINES, "corpus_files": CORPUS_FILES,
           "count_file_lines": COUNT_FILE_LINES, "model_runs": MODEL_RUNS, "prefix_requests": PREFIX_REQUESTS}


def at(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def line(line_id: int, value: str | None, file_id: int = 1, line_no: int | None = None,
         written: int = 0, read: int = 0) -> dict:
    return {"line_id": line_id, "file_id": file_id, "line_no": line_no if line_no is not None else line_id,
            "value": value, "written_at": at(written), "read_at": at(read)}


def write_tables(folder: str, **rows: list[dict]) -> str:
    """Write each named list of row dicts to ``folder/<name>.parquet``."""
    os.makedirs(folder, exist_ok=True)
    for name, data in rows.items():
        schema = SCHEMAS[name]
        cols = {f.name: [r.get(f.name) for r in data] for f in schema}
        pq.write_table(pa.table(cols, schema=schema), os.path.join(folder, f"{name}.parquet"))
    return folder
