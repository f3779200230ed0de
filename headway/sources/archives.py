"""Downloaded timetable archives expanded into numbered text lines, and
lines parsed back into timetable tables by header name.

An archive (zip) cannot be split, so each is expanded by one task inside
``mapInPandas``; lines are yielded in bounded batches, never as a whole
archive, and parsing into columns then runs on the JVM with ``from_csv``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway import schemas
from headway.settings import TIMETABLE_MEMBERS

LINES_PER_BATCH = 10_000


def read_archives(spark: SparkSession, root: str, pattern: str = "*.zip") -> DataFrame:
    """Archive files under ``root`` as ``snapshot_id, content``; the snapshot id
    is the last run of digits in the archive's path (``<id>.zip`` or ``<id>/feed.zip``)."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .load(root)
    )
    sid = F.regexp_extract("path", r"([0-9]+)[^0-9]*$", 1).try_cast("bigint")
    return files.select(sid.alias("snapshot_id"), "content")


def unpack_timetables(archives: DataFrame, keep=TIMETABLE_MEMBERS) -> DataFrame:
    """``snapshot_id, member, line_no, line`` for every line of the archive
    members whose name is exactly one of ``keep`` (members in folders, and
    files such as ``shapes.txt``, are skipped). Lines are numbered from 1 and
    a leading byte-order mark is removed."""
    wanted = frozenset(keep)

    def expand(batches):
        import io
        import zipfile

        import pandas as pd

        for pdf in batches:
            for sid, raw in zip(pdf["snapshot_id"], pdf["content"]):
                with zipfile.ZipFile(io.BytesIO(bytes(raw))) as archive:
                    for name in archive.namelist():
                        if name not in wanted:
                            continue
                        rows = []
                        with archive.open(name) as member:
                            text = io.TextIOWrapper(member, encoding="utf-8-sig", newline="")
                            for no, line in enumerate(text, start=1):
                                rows.append((sid, name, no, line.rstrip("\r\n")))
                                if len(rows) >= LINES_PER_BATCH:
                                    yield pd.DataFrame(rows, columns=["snapshot_id", "member", "line_no", "line"])
                                    rows = []
                        if rows:
                            yield pd.DataFrame(rows, columns=["snapshot_id", "member", "line_no", "line"])

    return archives.select("snapshot_id", "content").mapInPandas(expand, schemas.TIMETABLE_LINES)


def timetable_table(lines: DataFrame, member: str) -> DataFrame:
    """One member's lines parsed by its header into text columns plus
    ``snapshot_id``: the shape of the stored ``tt_*`` tables. Headers are
    fetched once per archive (a handful of short rows); records are parsed on
    the JVM with ``from_csv``, so quoted commas and doubled quotes survive."""
    rows = lines.filter(F.col("member") == member)
    headers = rows.filter(F.col("line_no") == 1).select("snapshot_id", "line").collect()
    parsed = None
    for header in {h["line"] for h in headers}:
        names = [n.strip().strip('"') for n in header.split(",")]
        ids = [h["snapshot_id"] for h in headers if h["line"] == header]
        schema = ", ".join(f"`{n}` STRING" for n in names)
        body = rows.filter((F.col("line_no") > 1) & F.col("snapshot_id").isin(ids) & (F.col("line") != ""))
        typed = body.select(
            "snapshot_id", F.from_csv("line", schema, {"escape": '"', "quote": '"'}).alias("r")
        ).select("snapshot_id", "r.*")
        parsed = typed if parsed is None else parsed.unionByName(typed, allowMissingColumns=True)
    return parsed
