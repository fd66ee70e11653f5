"""Raw text files read back as numbered lines, also when a file spans many blocks."""

from __future__ import annotations

import os

from velotags.sources.lines import read_text_files
from velotags.sources.trips import parse_trips


def test_line_numbers_across_blocks(spark, tmp_path):
    folder = tmp_path / "raw"
    folder.mkdir()
    expected = []
    for f in range(3):
        lines = [f"{f},{i},{'x' * (i % 37)}" for i in range(400 + 50 * f)]
        (folder / f"part{f}.csv").write_text("\n".join(lines) + "\n")
        expected += [(f"part{f}.csv", i, v) for i, v in enumerate(lines)]
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        df = read_text_files(spark, str(folder), root=str(folder))
        assert df.rdd.getNumPartitions() > 3
        got = sorted(tuple(r) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == sorted(expected)


def test_csv_round_trip_through_text(spark, tmp_path):
    # Invented trip lines rendered as a text file, then read and parsed again.
    lines = [
        "1,6000,2013-08-29 14:13,Alpha,1,2013-08-29 15:53,Beta,2,10,Subscriber,94107",
        "2,4800,2013-08-29 9:5,Beta,2,2013-08-29 10:25,Alpha,1,10,Subscriber,",
    ]
    path = os.path.join(str(tmp_path), "trips_20130829.csv")
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    trips = parse_trips(read_text_files(spark, path, root=str(tmp_path))).orderBy("line_no").collect()
    assert [(t["file"], t["line_no"], t["trip_id"], t["zip_code"]) for t in trips] == [
        ("trips_20130829.csv", 0, 1, "94107"),
        ("trips_20130829.csv", 1, 2, ""),
    ]


def test_drop_edge_lines(spark):
    from tests.lines import lines_df
    from velotags.sources.lines import drop_edge_lines

    df = lines_df(spark, {"a": "h1\nh2\nh3\nx\ny\nend", "b": "h1\nh2\nh3\nz\nend"})
    got = sorted((r["file"], r["value"]) for r in drop_edge_lines(df, 3, 1).collect())
    assert got == [("a", "x"), ("a", "y"), ("b", "z")]


def test_raw_exports_round_trip_to_line_tables(spark, data_root, tmp_path):
    from velotags.sources.lines import LINE_TABLES, read_lines, write_line_tables

    sf = os.path.join(data_root, "sf0.001")
    raw = tmp_path / "raw"
    expected = {}
    for table in LINE_TABLES:
        rows = read_lines(spark, sf, table).collect()
        expected[table] = sorted((r["file"], r["line_no"], r["value"]) for r in rows)
        by_file = {}
        for f, n, v in expected[table]:
            by_file.setdefault(f, []).append((n, v))
        for f, lines in by_file.items():
            target = raw / f
            target.parent.mkdir(parents=True, exist_ok=True)
            with open(target, "w", encoding="utf-8", newline="") as fh:
                fh.write("".join(v + "\n" for _, v in sorted(lines)))
    out = str(tmp_path / "tables")
    written = write_line_tables(spark, str(raw), out)
    assert sorted(written) == sorted(LINE_TABLES)
    for table in LINE_TABLES:
        got = sorted(tuple(r) for r in read_lines(spark, out, table).collect())
        assert got == expected[table], table


def test_missing_exports_are_skipped(spark, tmp_path):
    from velotags.sources.lines import write_line_tables

    raw = tmp_path / "raw"
    raw.mkdir()
    (raw / "stations.csv").write_text("1,A,1.0,2.0,3,L,2014-01-01\n")
    written = write_line_tables(spark, str(raw), str(tmp_path / "out"))
    assert list(written) == ["station_lines"]
