"""Records of the CSV members of zip archives, read one member a task.

Each member's packed bytes are first dealt out on their own, so that the members of
one archive are unpacked and parsed side by side, in bounded memory whatever
their size. Unlike a strict CSV reader, this one goes on after a record with too
few or too many fields: such records are numbered and marked, not fatal.

An empty line is no record. A quoted field may hold line breaks. Members that
cannot be unpacked to the end give no records, only a row with the error, and so do
archives that cannot be opened.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping, Sequence
from itertools import islice

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.sources.archives import is_selected

RECORDS_A_BATCH = 20_000
READ_BYTES = 1 << 20
MEMBER_SCHEMA = "archive string, member string, method int, packed_bytes bigint, full_bytes bigint, checksum bigint, content binary, error string"


def _failure(exc: Exception) -> str:
    return f"{type(exc).__name__}: {exc}"


def _members(batches):
    """Each selected member with its packed bytes, or what is wrong with the archive."""
    import zipfile

    import pyarrow as pa

    names = [field.split()[0] for field in MEMBER_SCHEMA.split(", ")]
    kinds = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(field.split()[0], kinds[field.split()[1]]) for field in MEMBER_SCHEMA.split(", ")])

    def row(*values):
        return pa.RecordBatch.from_pylist([dict(zip(names, values))], schema)

    for batch in batches:
        for path, value in zip(batch.column("path").to_pylist(), batch.column("content")):
            content = value.as_buffer()
            try:
                infos = zipfile.ZipFile(pa.BufferReader(content)).infolist()
            except Exception as exc:
                yield row(path, None, None, None, None, None, None, _failure(exc))
                continue
            for info in infos:
                if info.is_dir() or not is_selected(info.filename):
                    continue
                # A member's own header repeats its name and extra field before the data.
                head = content[info.header_offset:info.header_offset + 30].to_pybytes()
                start = info.header_offset + 30 + int.from_bytes(head[26:28], "little") + int.from_bytes(head[28:30], "little")
                error = "RuntimeError: the member is encrypted" if info.flag_bits & 1 else None
                yield row(path, info.filename, info.compress_type, info.compress_size, info.file_size, info.CRC,
                          content[start:start + info.compress_size].to_pybytes(), error)


def _opened(row: dict):
    """A member's bytes as a readable file that checks their length and checksum."""
    import io
    import zipfile

    info = zipfile.ZipInfo(row["member"])
    info.compress_type, info.compress_size, info.file_size, info.CRC = row["method"], row["packed_bytes"], row["full_bytes"], row["checksum"]
    return zipfile.ZipExtFile(io.BytesIO(row["content"]), "r", info)


def parsed(file, layouts: Mapping[str, Sequence[str]]) -> Iterator[dict]:
    """The records after the header of a CSV file, some at a time, as Arrow columns.

    Each part has either good records, with the layout's columns, or bad ones,
    with their ``problem``. Nothing if the header holds all columns of no layout.
    """
    import csv
    import io

    import pyarrow as pa
    import pyarrow.compute as pc

    csv.field_size_limit(sys.maxsize)
    records = csv.reader(io.TextIOWrapper(file, "utf-8-sig", newline=""))
    header = next(records, [])
    layout = next((name for name, columns in layouts.items() if set(columns) <= set(header)), None)
    if layout is None:
        return
    numbered = enumerate(filter(None, records), 1)
    while some := list(islice(numbered, RECORDS_A_BATCH)):
        good = [(number, record) for number, record in some if len(record) == len(header)]
        bad = [(number, "short" if len(record) < len(header) else "long") for number, record in some if len(record) != len(header)]
        if bad:
            numbers, problems = zip(*bad)
            yield {"layout": pa.array([layout] * len(bad)), "record_no": pa.array(numbers), "problem": pa.array(problems)}
        if good:
            fields = list(zip(*(record for _, record in good)))
            texts = {c: pa.array(fields[header.index(c)], pa.string()) for c in layouts[layout]}
            yield {"layout": pa.array([layout] * len(good)), "record_no": pa.array([number for number, _ in good])} | {
                c: pc.if_else(pc.equal(x, ""), None, x) for c, x in texts.items()}


def scan_records(archives: DataFrame, layouts: Mapping[str, Sequence[str]]) -> DataFrame:
    """One row per record of every selected member whose header holds a layout's columns.

    ``layouts`` names them; the first that fits counts. Columns: archive, member,
    layout, record_no (from 1), problem ('short', 'long' or NULL), error, then all
    columns of the layouts as text, with NULL for empty fields and in bad records.
    Rows with an ``error`` stand for archives and members that cannot be read.
    """
    columns = list(dict.fromkeys(c for names in layouts.values() for c in names))

    def read(batches):
        import io

        import pyarrow as pa

        schema = pa.schema([("archive", pa.string()), ("member", pa.string()), ("layout", pa.string()), ("record_no", pa.int64()),
                            ("problem", pa.string()), ("error", pa.string()), *((c, pa.string()) for c in columns)])
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                place = {"archive": row["archive"], "member": row["member"]}
                try:
                    if row["error"]:
                        raise RuntimeError(row["error"])
                    with _opened(row) as file:  # to the end first, so that a damaged member gives nothing
                        text = io.TextIOWrapper(file, "utf-8-sig")
                        while text.read(READ_BYTES):
                            pass
                except Exception as exc:
                    yield pa.RecordBatch.from_pylist([place | {"error": row["error"] or _failure(exc)}], schema)
                    continue
                with _opened(row) as file:
                    for part in parsed(file, layouts):
                        size = len(part["layout"])
                        part |= {name: pa.array([value] * size, pa.string()) for name, value in place.items()}
                        yield pa.RecordBatch.from_arrays([part.get(f.name, pa.nulls(size, f.type)) for f in schema], schema=schema)

    texts = ", ".join(f"`{c}` string" for c in columns)
    tasks = archives.sparkSession.sparkContext.defaultParallelism
    return (archives.select("path", "content").mapInArrow(_members, MEMBER_SCHEMA).repartition(tasks)
            .mapInArrow(read, f"archive string, member string, layout string, record_no bigint, problem string, error string, {texts}"))


# Executors need these functions even when the package is not installed on them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
