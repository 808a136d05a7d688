"""Scans of raw files: JSON arrays or JSON Lines of records, and CSV files.

Every scan numbers its rows in source order, by file name and then by place in the
file, because deduplication keeps the first record in source order and Spark does
not keep row order through a shuffle.

Large files are read by many tasks.  A JSON array has no marks between its records
that a task could look for, so its files are read twice: first each task tells how
its part changes nesting and quoting, from which the state at the start of every
part follows; then each task cuts its part into records.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.functions.sql import ident
from reelkit.sources.sinks import open_file

#: Bits of a row number for its place in the file; those above number the files.
PLACE_BITS = 42
#: Stands for quoted empty text while a CSV file is parsed, since Spark takes empty text for null.
_EMPTY = "\0empty\0"
_ESCAPED = re.compile(r"\\.", re.DOTALL)


def _files(spark: SparkSession, path: str | Sequence[str]) -> list[tuple[str, str, int]]:
    """(name, path to open, bytes) of every file, sorted by name; only names and sizes are read."""
    found = spark.read.format("binaryFile").load(path)
    filled = {r["file_path"]: tuple(r) for r in found.select("_metadata.file_path", "path", "length").collect()}
    # Files without a byte are listed, but never read; a list may write the local root as three slashes.
    listed = (re.sub("^file:/+", "file:/", name) for name in found.inputFiles())
    return sorted(({name: (name, name, 0) for name in listed} | filled).values())


def _numbered(rows: DataFrame, files: list[tuple[str, str, int]], place: Column, name: str) -> DataFrame:
    """``rows`` with their number ``name`` in place of ``start``: the file's, then their place in it."""
    rows = rows.withColumn(name, place).drop("start")
    if len(files) == 1:
        return rows
    numbers = rows.sparkSession.createDataFrame([(f, i) for i, (f, _, _) in enumerate(files)], "src_file string, file_no bigint")
    return rows.join(numbers, "src_file").withColumn(name, F.shiftleft("file_no", PLACE_BITS) + F.col(name)).drop("file_no")


def _place() -> Column:
    """A number that ascends within a file read in parts: every row takes at least a byte."""
    return F.col("start") + F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))


# ---------------------------------------------------------------- JSON arrays

def _nesting(text: str, quoted: bool) -> tuple[bool, int, int]:
    """Whether ``text`` ends within quotes, and how it changes nesting outside and inside them."""
    parts = _ESCAPED.sub("", text).split('"')
    change = [0, 0]
    for side in (0, 1):
        some = "".join(parts[side::2])
        change[side] = some.count("{") + some.count("[") - some.count("}") - some.count("]")
    if quoted:
        change.reverse()
    return quoted ^ (len(parts) % 2 == 0), change[0], change[1]


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, list[str]]]:
    """Texts of a batch by the part of a file they belong to, each ending with its brace again."""
    for batch in batches:
        own: tuple | None = None
        for file, start, value in zip(*(c.to_pylist() for c in batch.columns)):
            if own is None or own[:2] != (file, start):
                if own:
                    yield own
                own = (file, start, [])
            own[2].append(value + "}")
        if own:
            yield own


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per part of a file: does it change quoting, its nesting if it starts outside or inside quotes, its bytes."""
    found: dict[tuple[str, int], list] = {}
    for file, start, texts in _parts(batches):
        text, held = "".join(texts), found.setdefault((file, start), [False, 0, 0, 0])
        held[0], outside, inside = _nesting(text, held[0])
        held[1], held[2], held[3] = held[1] + outside, held[2] + inside, held[3] + len(text.encode())
    rows = [(*k, *v) for k, v in found.items()]
    yield pa.RecordBatch.from_pylist([dict(zip(("src_file", "start", "turns", "outside", "inside", "bytes"), r)) for r in rows], _SUMMARY)


_SUMMARY = pa.schema([("src_file", pa.string()), ("start", pa.int64()), ("turns", pa.bool_()), ("outside", pa.int64()), ("inside", pa.int64()), ("bytes", pa.int64())])
_CUT = pa.schema([("src_file", pa.string()), ("start", pa.int64()), ("place", pa.int64()), ("part", pa.int32()), ("body", pa.string())])


def _cut(states: Mapping[tuple[str, int], tuple[bool, int]], whole: bool):
    """Cut parts of files into records: the ``whole`` ones, or those that other parts continue.

    ``part`` is 0 for the end of a record that began earlier and 1 for a beginning.
    """

    def record(text: str, first: bool) -> str:
        own = text.lstrip(" \t\r\n")
        # Without its mark a record keeps the brace before it, so that it does not pass as sound.
        return own[1:].strip(" \t\r\n") if own[:1] == ("[" if first else ",") else "}" + text

    def run(batches):
        key, quoted, depth, place, held, late = None, False, 0, 0, [], False

        def unfinished():
            if held and not whole and depth != -1:  # which is reached only after the array
                yield {"src_file": key[0], "start": key[1], "place": place, "part": 0 if late else 1, "body": "".join(held)}

        for file, start, texts in _parts(batches):
            rows = []
            if (file, start) not in states:
                continue
            if key != (file, start):
                rows += unfinished()
                key, place, held = (file, start), 0, []
                quoted, depth = states[key]
                late = quoted or depth > 1
            for text in texts:
                quoted, change, _ = _nesting(text, quoted)
                depth += change
                held.append(text)
                if depth == 1 and not quoted:
                    if whole != late:
                        body = "".join(held)
                        rows.append({"src_file": file, "start": start, "place": place, "part": 0 if late else None,
                                     "body": body if late else record(body, start == 0 and place == 0)})
                    late, held, place = False, [], place + 1
            yield pa.RecordBatch.from_pylist(rows, _CUT)
        yield pa.RecordBatch.from_pylist(list(unfinished()), _CUT)

    return run


def _array_records(spark: SparkSession, path: str | Sequence[str], files: list[tuple[str, str, int]]) -> tuple[DataFrame, list[str]]:
    """``(src_file, start, place, body)`` of the sound array files, and the names of the damaged ones."""
    texts = spark.read.text(path, lineSep="}").select("_metadata.file_path", F.col("_metadata.file_block_start").alias("start"), "value")
    summary = "src_file string, start long, turns boolean, outside long, inside long, bytes long"
    parts: dict[str, list] = {name: [] for name, _, _ in files}
    for r in texts.mapInArrow(_summaries, summary).collect():  # a row for each part that a task reads
        parts[r["src_file"]].append(tuple(r)[1:])
    states: dict[tuple[str, int], tuple[bool, int]] = {}
    damaged = []
    for name, _, size in files:
        quoted, depth, seen, own = False, 0, 0, {}
        for start, turns, outside, inside, length in sorted(parts[name]):
            own[name, start] = (quoted, depth)
            quoted, depth, seen = quoted ^ turns, depth + (inside if quoted else outside), seen + length
        # The text after the last record gets a brace too many, which a sound file shows.
        if quoted or depth != -1 or seen != size + 1:
            damaged.append(name)
        else:
            states |= own
    schema = "src_file string, start long, place long, part int, body string"
    records = texts.mapInArrow(_cut(states, True), schema)
    if any(quoted or depth > 1 for quoted, depth in states.values()):
        pieces = texts.mapInArrow(_cut(states, False), schema)
        number = F.expr("sum(part) OVER (PARTITION BY src_file ORDER BY start, part)")  # at most two rows for each part
        joined = pieces.withColumn("number", number).groupBy("src_file", "number").agg(F.array_sort(F.collect_list(F.struct("start", "part", "place", "body"))).alias("all"))
        text = F.concat_ws("", F.col("all.body"))
        mark = "^[ \\t\\r\\n]*[,\\[][ \\t\\r\\n]*"
        stitched = joined.select("src_file", F.col("all")[0]["start"].alias("start"), F.col("all")[0]["place"].alias("place"), F.lit(1).alias("part"), F.regexp_replace(text, mark, "").alias("body"))
        records = records.union(stitched)
    return records.drop("part"), damaged


def scan_json_records(spark: SparkSession, path: str | Sequence[str], json_lines: bool = False) -> DataFrame:
    """Records of JSON files as ``(src_file, rec_id, body)``.

    Each file holds one JSON array of objects, on any number of lines, or with
    ``json_lines=True`` one record per line.  ``rec_id`` is unique and ascends in
    source order: by file name, then by place in the file.  ``body`` is the record's
    text as it stands.  A file that is empty, cut short or not one array becomes one
    record holding all its text, and a malformed record stays as it is, so that
    quarantine finds them.
    """
    files = _files(spark, path)
    if json_lines:
        lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("src_file"), F.col("_metadata.file_block_start").alias("start"), F.col("value").alias("body"))
        return _numbered(lines, files, _place(), "rec_id").where(F.trim("body") != "").select("src_file", "rec_id", "body")
    records, damaged = _array_records(spark, path, files)
    rows = _numbered(records, files, F.col("start") + F.col("place"), "rec_id").select("src_file", "rec_id", "body")
    if damaged:
        texts = spark.read.text([p for name, p, _ in files if name in damaged], wholetext=True).select("_metadata.file_path", "value")
        known = spark.createDataFrame([(name, i << PLACE_BITS) for i, (name, _, _) in enumerate(files) if name in damaged], "src_file string, rec_id bigint")
        rows = rows.union(known.join(texts.withColumnRenamed("file_path", "src_file"), "src_file", "left").select("src_file", "rec_id", F.coalesce("value", F.lit("")).alias("body")))
    return rows


# ---------------------------------------------------------------- CSV

def _headers(spark: SparkSession, files: list[tuple[str, str, int]]) -> dict[tuple[str, ...], list[str]]:
    """The files by their header; one that is empty or does not end with a line break raises an error."""
    found: dict[tuple[str, ...], list[str]] = {}
    for name, path, size in files:
        with open_file(spark, path) as file:
            header = file.readline() if size else None
            if header is None or file.last_byte(size) != 10:
                raise ValueError(f"{name} is empty or cut short")
        found.setdefault(tuple(next(csv.reader([header.lstrip("\ufeff")]))), []).append(path)
    return found


def _check_quotes(spark: SparkSession, paths: Sequence[str]) -> None:
    """Raise an error if a file ends within a quoted field: quotes come in pairs, doubled ones too."""
    quotes = F.sum(F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit(""))))
    open_ = spark.read.text(paths).groupBy("_metadata.file_path").agg(quotes.alias("quotes")).where("quotes % 2 = 1").first()
    if open_:
        raise ValueError(f"{open_['file_path']} ends within a quoted field")


def scan_csv(
    spark: SparkSession, path: str | Sequence[str], columns: Mapping[str, str] | None = None, multi_line: bool = True, number_as: str | None = "src_line",
) -> DataFrame:
    """CSV files with headers as a table with the given ``columns`` (name to type), then ``number_as``.

    Columns are found by name, so files may order them differently; without
    ``columns`` those of the first file are read as text.  Unquoted empty fields are
    null, quoted ones empty text.  Rows are numbered in source order, by file name,
    then by place; ``number_as=None`` leaves the number out.  A missing column, a
    file that is empty or doesn't end with a line break, a row with too few or too many
    fields and a value that isn't of its column's type raise an error.

    Quoted fields may hold commas, quotes and line breaks (``multi_line=True``, one
    task per file); pass ``multi_line=False`` for large files without line breaks
    in fields, such as ratings, so that the read splits.
    """
    files = _files(spark, path)
    headers = _headers(spark, files)
    wanted = dict(columns or dict.fromkeys(next(iter(headers), ()), "string"))
    parts = []
    for header, paths in headers.items():
        if missing := [c for c in wanted if c not in header]:
            raise ValueError(f"{paths[0]} has no column {', '.join(missing)}")
        if multi_line:
            _check_quotes(spark, paths)
        schema = ", ".join(f"{ident(c)} {wanted.get(c, 'string')}" for c in header)
        rows = (
            spark.read.schema(schema).option("header", True).option("enforceSchema", False).option("multiLine", multi_line)
            .option("escape", '"').option("emptyValue", _EMPTY).option("mode", "FAILFAST").option("columnPruning", False).csv(paths)
        )
        cells = [F.when(F.col(ident(c)) == _EMPTY, "").otherwise(F.col(ident(c))).alias(c) if kind == "string" else F.col(ident(c)) for c, kind in wanted.items()]
        parts.append(rows.select(*cells, F.col("_metadata.file_path").alias("src_file"), F.col("_metadata.file_block_start").alias("start")))
    if not parts:
        raise ValueError(f"no files at {path}")
    tables = [(_numbered(p, files, _place(), number_as) if number_as else p.drop("start")).drop("src_file") for p in parts]
    table = tables[0]
    for other in tables[1:]:
        table = table.unionByName(other)
    return table
