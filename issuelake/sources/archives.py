"""Unpacking zipped exports into landing folders of JSON Lines.

Each archive is one row with its bytes. Unzipping is the only step Spark has
no built-in for, so a ``mapInPandas`` function reads each archive inside the
task that holds it. Members are read as streams: their records leave the task
in pieces of bounded size, so a member may be far larger than a task's memory.
Whether a member is valid is only known at its end; the pieces of broken ones
are left out when the landing folders are written.
"""

from __future__ import annotations

import codecs
import io
import json
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuelake.sources.storage import remove_own_folder

#: Characters read from a member at a time, and characters of records that leave a task together.
CHUNK_CHARS, PIECE_CHARS = 1 << 16, 1 << 20
_BLANKS = re.compile(r"[ \t\n\r]*")
_BROKEN = (zipfile.BadZipFile, zlib.error, EOFError, OSError, ValueError, NotImplementedError, RuntimeError)

_COLUMNS = ["archive", "archive_name", "entity", "export_day", "opened", "member_name", "bytes", "records", "lines"]
MEMBER_SCHEMA = (
    "archive bigint, archive_name string, entity string, export_day date, opened boolean, "
    "member_name string, bytes bigint, records bigint, lines string"
)


def _no_number(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def array_elements(chunks: Iterator[str]) -> Iterator[str]:
    """The text of every element of one JSON array that arrives in chunks; ValueError if it is anything else.

    Only the element at hand is kept.
    """
    decoder = json.JSONDecoder(parse_constant=_no_number)
    text, at, ended, expected = "", 0, False, "array"
    while True:
        at = _BLANKS.match(text, at).end()
        if at < len(text):
            sign = text[at]
            if expected == "array" and sign == "[":
                at, expected = at + 1, "element or end"
                continue
            if expected.endswith("end") and sign == "]":
                at, expected = at + 1, "nothing"
                continue
            if expected == "comma or end" and sign == ",":
                at, expected = at + 1, "element"
                continue
            if not expected.startswith("element"):
                raise ValueError(f"{sign} in place of {expected}")
            try:
                end = decoder.raw_decode(text, at)[1]
            except ValueError:
                end = len(text)
                if ended:
                    raise
            # A number may go on in the next chunk.
            if end < len(text) and text[end] not in ".eE":
                yield text[at:end]
                at, expected = end, "comma or end"
                continue
        if ended:
            if expected == "nothing":
                return
            raise ValueError(f"the text ends in place of {expected}")
        # Twice as much text each time, so that a long element isn't parsed again for every chunk.
        more = "".join(islice(chunks, 1 + (len(text) - at) // CHUNK_CHARS))
        text, at, ended = text[at:] + more, 0, not more


def object_lines(chunks: Iterator[str]) -> Iterator[str]:
    """Every line that is not blank, of a text that arrives in chunks; ValueError if one is not a JSON object."""
    rest: list[str] = []

    def lines() -> Iterator[str]:
        for chunk in chunks:
            first, *others = chunk.split("\n")
            rest.append(first)
            for other in others:
                yield "".join(rest)
                rest[:] = [other]
        yield "".join(rest)

    for line in lines():
        line = line.strip(" \t\r\f\v")
        if line:
            if not isinstance(json.loads(line, parse_constant=_no_number), dict):
                raise ValueError("a line is not an object")
            yield line


def _chunks(archive: zipfile.ZipFile, member: zipfile.ZipInfo) -> Iterator[str]:
    decoder = codecs.getincrementaldecoder("utf-8")()
    with archive.open(member) as content:
        while data := content.read(CHUNK_CHARS):
            yield decoder.decode(data)
        yield decoder.decode(b"", final=True)


def _pieces(archive: zipfile.ZipFile, member: zipfile.ZipInfo) -> Iterator[tuple[int | None, str | None]]:
    """The records of a member as pieces of JSON Lines, then their number, or None if the member is broken."""
    read = object_lines if member.filename.endswith(".jsonl") else array_elements
    records, held, size = 0, [], 0
    try:
        for record in read(filter(None, _chunks(archive, member))):
            # Line breaks in valid JSON only stand between its parts.
            held.append(record.replace("\n", " ").replace("\r", " "))
            records, size = records + 1, size + len(record)
            if size >= PIECE_CHARS:
                yield None, "\n".join(held)
                held, size = [], 0
    except _BROKEN:
        yield None, None
        return
    if held:
        yield None, "\n".join(held)
    yield records, None


def _member_rows(row: tuple) -> Iterator[tuple]:
    """The rows of one archive in the order of ``_COLUMNS``."""
    head = (row.archive, row.archive_name, row.entity, row.export_day)
    try:
        archive = zipfile.ZipFile(io.BytesIO(bytes(row.content)))
    except (*_BROKEN, TypeError):
        yield (*head, False, None, None, None, None)
        return
    for member in archive.infolist():
        name = member.filename
        if name.endswith((".json", ".jsonl")) and not name.startswith("__MACOSX/"):
            for records, lines in _pieces(archive, member):
                yield (*head, True, name, member.file_size, records, lines)


def _unzip(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Unpack archives; rows leave the task together until their text reaches the size of a piece."""

    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=_COLUMNS).astype({"bytes": "Int64", "records": "Int64"})

    for batch in batches:
        held, size = [], 0
        for row in batch.itertuples(index=False):
            for found in _member_rows(row):
                held.append(found)
                size += len(found[-1] or "")
                if size >= PIECE_CHARS:
                    yield frame(held)
                    held, size = [], 0
        if held:
            yield frame(held)


def unzip_members(archives: DataFrame) -> DataFrame:
    """The records of every wanted member in pieces (``lines``), and one more row per member with their number.

    ``records`` is NULL for a member that is not valid JSON in its layout.
    ``opened`` is false, and the member columns NULL, for an archive that
    can't be read as a zip.
    """
    rows = archives.select(F.monotonically_increasing_id().alias("archive"), "archive_name", "entity", "export_day", "content")
    return rows.mapInPandas(_unzip, MEMBER_SCHEMA)


def land_zip_exports(spark: SparkSession, archives: DataFrame, landing_root: str) -> tuple[DataFrame, DataFrame]:
    """Unpack every archive into ``landing_root`` as JSON Lines; report members and rejects.

    Valid members' records are written under ``entity=<e>/day=<d>/arrived=<a>``,
    with entity and day taken from each member path and the archive's export
    day as ``arrived``. All archives of an export day land together: a rerun
    replaces what that day's archives landed, and leaves records of the same
    member day alone that came with other days. A member that is damaged or
    not UTF-8 counts no records and leaves the rest of its archive alone.
    Returns (members, rejected): one row per unpacked member with its byte and
    record counts, and the archives that could not be opened.
    """
    root = landing_root.rstrip("/")
    staging = f"{root}/_staging/{uuid.uuid4().hex}"
    report = f"{root}/_reports/{uuid.uuid4().hex}"
    unzip_members(archives).write.parquet(staging)
    try:
        found = spark.read.schema(MEMBER_SCHEMA).parquet(staging)
        members = found.where(F.col("opened") & F.col("lines").isNull())
        valid = members.where(F.col("records").isNotNull()).select("archive", "member_name")
        folders = r"^([^/]+)/([^/]+)/"
        landed = (
            found.where(F.col("lines").isNotNull() & F.col("member_name").rlike(folders))
            .join(valid, ["archive", "member_name"], "left_semi")
            .select(
                F.regexp_extract("member_name", folders, 1).alias("entity"),
                F.regexp_extract("member_name", folders, 2).alias("day"),
                F.col("export_day").alias("arrived"),
                "lines",
            )
        )
        (
            landed.hint("rebalance", "entity", "day")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("entity", "day", "arrived")
            .text(root)
        )
        found.where(F.col("lines").isNull()).drop("archive", "lines").write.parquet(report)
    finally:
        remove_own_folder(spark, staging)
    reported = spark.read.parquet(report)
    return (
        reported.where("opened").select("archive_name", "member_name", "entity", "export_day", "bytes", "records"),
        reported.where("not opened").select("archive_name", "entity", "export_day"),
    )
