"""The archive scan: plain file first, else its xz archive; missing names and
corrupt archives fail."""

from __future__ import annotations

import lzma

import pytest

from frayscope.sources.archives import choose_files, scan_event_archives

# Made-up event rows for the test: a quoted note with a comma, a doubled
# quote and a newline, and an unpadded country code.
HEADER = "event_id_cnty,iso,event_date,notes,latitude,longitude,updated_at\n"
ROW_A = 'A1,048,2021-01-02,"north, ""quoted""\nsecond line",1.5,2.5,2021-01-03T00:00:00.000\n'
ROW_B = "B1,36,2021-02-02,,0.25,-3.0,2021-02-03T10:00:00.000\n"


def _write(path, text, compress=False):
    data = text.encode("utf-8")
    if compress:
        with lzma.open(path, "wb") as f:
            f.write(data)
    else:
        path.write_bytes(data)


def test_plain_wins_and_archives_decode(spark, tmp_path):
    _write(tmp_path / "a.csv", HEADER + ROW_A)
    _write(tmp_path / "a.csv.xz", HEADER + ROW_B, compress=True)
    _write(tmp_path / "b.csv.xz", "iso,event_id_cnty,event_date,notes,latitude,longitude,updated_at\n"
           + "36,B1,2021-02-02,,0.25,-3.0,2021-02-03T10:00:00.000\n", compress=True)
    names = [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")]
    plain, archives = choose_files(spark, names)
    assert plain == [str(tmp_path / "a.csv")] and archives == [str(tmp_path / "b.csv.xz")]
    rows = sorted(scan_event_archives(spark, names).collect(), key=lambda r: r["event_id_cnty"])
    assert [r["event_id_cnty"] for r in rows] == ["A1", "B1"]
    assert rows[0]["notes"] == 'north, "quoted"\nsecond line'
    assert rows[1]["iso"] == "36" and rows[1]["notes"] is None and rows[1]["longitude"] == -3.0
    assert rows[0]["updated_at"].year == 2021


def test_missing_name_fails(spark, tmp_path):
    _write(tmp_path / "a.csv", HEADER + ROW_A)
    with pytest.raises(FileNotFoundError):
        choose_files(spark, [str(tmp_path / "a.csv"), str(tmp_path / "gone.csv")])


def test_corrupt_archive_fails(spark, tmp_path):
    # Deliberately corrupted archive bytes, made up for the test.
    (tmp_path / "c.csv.xz").write_bytes(b"\xfd7zXZ\x00 not really xz")
    with pytest.raises(Exception):
        scan_event_archives(spark, [str(tmp_path / "c.csv")]).collect()
