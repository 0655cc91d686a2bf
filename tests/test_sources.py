"""Round trips through the file readers and writers."""

from __future__ import annotations

import datetime as dt
import gzip
import os
import tempfile

from contrail.sinks.stored import PartitionedTable, WholeTable
from contrail.sinks.text import write_lines
from contrail.sources.csv_files import read_flights_csv, read_markets_csv
from contrail.sources.extracts import PUNCTUALITY_LAYOUT, read_extract


def _ontime_line(fields: dict[int, str]) -> str:
    cells = ["" for _ in range(46)]
    for pos, text in fields.items():
        cells[pos - 1] = text
    return ",".join(cells)


def test_flights_csv_plain_and_gzip(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    header = ",".join(f"h{i}" for i in range(1, 47))
    # Made-up records; the second has a city with a comma and doubled quotes.
    lines = [
        header,
        _ontime_line({6: '"2008-01-07"', 7: '"AA"', 8: "19805", 9: '"AA"', 11: "12", 12: '"ORD"', 13: '"Chicago, IL"',
                      18: '"LAX"', 24: '"0930"', 28: "0.00", 37: "-7.00", 38: "0.00", 39: "0.00", 42: "0.00", 44: "0.00"}),
        _ontime_line({6: '"2008-02-30"', 7: '"UA"', 8: "19977", 9: '"UA"', 11: "5", 12: '"SFO"', 13: '"Say ""Hi"", CA"',
                      18: '"JFK"', 24: '"2400"', 28: "1.00", 37: "", 38: "", 39: "", 42: "1.00", 44: "0.00"}),
    ]
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write("\n".join(lines) + "\n")
    with gzip.open(os.path.join(folder, "b.csv.gz"), "wt") as f:
        f.write("\n".join(lines[:2]) + "\n")
    rows = sorted(read_flights_csv(spark, folder).collect(), key=lambda r: (r["origin"], r["unique_carrier"]))
    assert len(rows) == 3
    first = rows[0]
    assert (first["flight_date"], first["origin"], first["dest"], first["crs_dep_time"], first["arr_delay"]) == (
        dt.date(2008, 1, 7), "ORD", "LAX", 930, -7)
    bad = rows[2]
    assert bad["flight_date"] is None and bad["dest"] == "JFK" and bad["crs_dep_time"] == 2400
    assert bad["arr_delay"] is None and bad["cancelled"] == 1


def test_markets_csv(spark):
    folder = tempfile.mkdtemp(prefix="markets-")
    cells = [""] * 26
    cells[0], cells[13], cells[20] = "120.00", " ord ", "ATL"
    with open(os.path.join(folder, "m.csv"), "w") as f:
        f.write(",".join(f"h{i}" for i in range(26)) + "\n" + ",".join(cells) + "\n")
    row = read_markets_csv(spark, folder).first()
    assert (row["passengers"], row["origin"], row["dest"]) == (120, " ord ", "ATL")


def test_extract_round_trip(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="extract-"), "punctuality")
    lines = spark.createDataFrame(
        [("19805\tORD\tLAX\t0\t1",), ("19805\tORD\tLAX\t1.00\t",), ("19977\tSFO",), ("",), ("1\t2\t3\t4\t5\t6",)], "line string"
    )
    write_lines(lines, folder)
    got = sorted(map(tuple, read_extract(spark, folder, PUNCTUALITY_LAYOUT).collect()), key=repr)
    assert got == sorted([
        ("19805", "ORD", "LAX", 0, 1), ("19805", "ORD", "LAX", 1, None), ("19977", "SFO", None, None, None),
        ("1", "2", "3", 4, 5),
    ], key=repr)
    write_lines(lines.limit(1), folder)
    assert read_extract(spark, folder, PUNCTUALITY_LAYOUT).count() == 1


def test_whole_table_is_replaced_and_keeps_the_last_two(spark):
    path = f"{tempfile.mkdtemp(prefix='stored-')}/table"

    def rows(*values):
        return spark.createDataFrame([(f"k{v}", v) for v in values], "k string, v int")

    table = WholeTable(spark, path, sort_by="k")
    assert table.read() is None and table.number() is None and table.built_from() is None
    WholeTable(spark, path).replace(rows(0), built_from="a-b")
    assert (table.number(), table.built_from()) == (1, "a-b")
    for number in range(2, 6):
        table.replace(rows(number))
    # Another writer's table stays, and of this one's the last two.
    assert [int(name[:12]) for name in sorted(os.listdir(path))] == [1, 4, 5]
    assert [tuple(r) for r in table.read().collect()] == [("k5", 5)]
    assert [tuple(r) for r in table.read(before=5).collect()] == [("k4", 4)]
    # A write that was lost half-way is not seen.
    os.mkdir(f"{path}/000000000006-")
    assert table.number() == 5
    # Repeating a batch gives what it gave before.
    for _ in range(2):
        table.upsert(spark.createDataFrame([("k5", 7), ("k6", 6)], "k string, v int"), ["k"], 6)
    assert sorted(map(tuple, table.read().collect())) == [("k5", 7), ("k6", 6)]
    table.replace(rows())
    assert table.read().collect() == []


def test_partitioned_table_writes_only_changed_partitions(spark):
    path = f"{tempfile.mkdtemp(prefix='stored-')}/table"
    table = PartitionedTable(spark, path, "origin string, carrier string, rank int", "origin")

    def rows(*values):
        return spark.createDataFrame(values, "origin string, carrier string, rank int")

    def files():
        return {name: sorted(os.listdir(f"{path}/{name}")) for name in os.listdir(path) if name.startswith("origin=")}

    assert table.read().collect() == []
    table.replace(rows())
    table.replace(rows(("007", "AA", 1), ("ORD", "AA", 1), ("ORD", "UA", 2), ("JFK", "DL", 1)))
    before = files()
    table.replace(rows(("ORD", "UA", 1), ("JFK", "DL", 1)))
    assert {name for name, own in files().items() if own != before[name]} == {"origin=ORD"}
    assert sorted(map(tuple, table.read().collect())) == [("007", "AA", 1), ("JFK", "DL", 1), ("ORD", "UA", 1)]
    table.upsert(rows(("ORD", "AA", 3), ("ORD", "UA", 4), ("SFO", "UA", 1)), ["origin", "carrier"])
    table.upsert(rows(("ORD", "UA", 5)), ["origin", "carrier"])
    assert sorted(map(tuple, table.read().where("origin IN ('ORD', 'SFO')").collect())) == [
        ("ORD", "AA", 3), ("ORD", "UA", 5), ("SFO", "UA", 1)
    ]
    table.replace_all(rows(("ORD", "AA", 1)))
    assert [tuple(r) for r in table.read().collect()] == [("ORD", "AA", 1)]


def test_command_line_lists_every_job(capsys):
    from contrail.__main__ import main

    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert {"top_carriers_by_origin", "load_ontime", "stream_top_airports"} <= set(listed)
    assert "flights_table_path" not in listed


def test_zip_folder_round_trip(spark):
    import zipfile

    from contrail.sources.archives import archive_lines, archive_status, parse_ontime_lines, read_archive_directory, read_archives

    folder = tempfile.mkdtemp(prefix="zips-")
    os.makedirs(os.path.join(folder, "b001"))
    header = ",".join(f"h{i}" for i in range(1, 47))
    # Made-up deliveries: one good archive with a readme, one header-only, one corrupt file.
    record = _ontime_line({6: '"2008-03-01"', 7: '"AA"', 8: "19805", 9: '"AA"', 11: "7", 12: '"ORD"', 18: '"LAX"',
                           24: '"0930"', 28: "0.00", 37: "5.00", 38: "5.00", 39: "0.00", 42: "0.00", 44: "0.00"})
    with zipfile.ZipFile(os.path.join(folder, "b001", "good.zip"), "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("flights.CSV", "\n".join([header, record, "", record]) + "\n")
        z.writestr("readme.html", "<p>about</p>")
    with zipfile.ZipFile(os.path.join(folder, "empty.zip"), "w") as z:
        z.writestr("flights.csv", header + "\n")
    with open(os.path.join(folder, "broken.zip"), "wb") as f:
        f.write(b"PK\x03\x04 not really a zip")
    # An intact member comes first in each damaged archive: a broken block, a wrong checksum, a cut file.
    stored = {}
    for name, method in (("block", zipfile.ZIP_DEFLATED), ("checksum", zipfile.ZIP_STORED), ("cut", zipfile.ZIP_DEFLATED)):
        path = os.path.join(folder, f"{name}.zip")
        with zipfile.ZipFile(path, "w", method) as z:
            z.writestr("a.csv", header + "\n" + record + "\n")
            z.writestr("b.csv", "".join(f"{header}{i}\n" for i in range(300)))
            at = z.getinfo("b.csv").header_offset + 60
        with open(path, "rb") as f:
            content = bytearray(f.read())
        stored[name] = content[: len(content) // 2] if name == "cut" else content
        if name != "cut":
            stored[name][at : at + 20] = b"\xff" * 20
        with open(path, "wb") as f:
            f.write(stored[name])
    contents = read_archives(read_archive_directory(spark, folder))
    rows = parse_ontime_lines(archive_lines(contents)).collect()
    assert len(rows) == 2 and all(r["origin"] == "ORD" and r["crs_dep_time"] == 930 for r in rows)
    audit = {os.path.basename(r["path"]): (r["ok"], r["csv_members"], r["records"]) for r in archive_status(contents).collect()}
    assert audit == {"good.zip": (True, 1, 2), "empty.zip": (True, 1, 0), "broken.zip": (False, None, None)} | {
        f"{name}.zip": (False, None, None) for name in stored
    }


def test_extract_separator_is_plain_text_and_empty_fields_can_be_null(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="extract-"), "piped")
    write_lines(spark.createDataFrame([("19805|ORD|LAX",), ("|.|",)], "line string"), folder)
    layout = (("carrier", "string"), ("origin", "string"), ("dest", "string"))
    assert sorted(map(tuple, read_extract(spark, folder, layout, sep="|").collect())) == [("", ".", ""), ("19805", "ORD", "LAX")]
    assert (None, ".", None) in set(map(tuple, read_extract(spark, folder, layout, sep="|", empty_is_null=True).collect()))
