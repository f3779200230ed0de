"""Protobuf payloads and zip archives, built by the tests, decoded and unpacked."""

import io
import zipfile

from headway.sources.archives import timetable_table, unpack_timetables


def test_unpack_keeps_only_expected_members(spark):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        # Made-up timetable members: a byte-order mark, a quoted name with a comma, and files to skip.
        z.writestr("stops.txt", '﻿stop_id,stop_name,stop_lat\n007,"Main St, ""Quay""",53.1\n008,,\n')
        z.writestr("shapes.txt", "shape_id\nx\n")
        z.writestr("sub/stops.txt", "stop_id\n9\n")
    df = spark.createDataFrame([(1761357600, bytearray(buf.getvalue()))], "snapshot_id bigint, content binary")
    lines = unpack_timetables(df)
    assert sorted({r.member for r in lines.collect()}) == ["stops.txt"]
    assert [r.line for r in lines.orderBy("line_no").collect()][0] == "stop_id,stop_name,stop_lat"
    stops = {r.stop_id: r for r in timetable_table(lines, "stops.txt").collect()}
    assert stops["007"].stop_name == 'Main St, "Quay"' and stops["007"].stop_lat == "53.1"
    assert stops["008"].stop_name is None and stops["007"].snapshot_id == 1761357600
