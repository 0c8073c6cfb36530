"""Tests for listing and copying landing zone files. All files are synthetic."""

from __future__ import annotations

from claimloom.feeds import CLINIC_CSV_FEED
from claimloom.sources.landing import list_landed_files
from claimloom.sources.storage import Location
from tests.senders import write_landing_lines
from tests.support import assert_rows

FILE_NAMES = ["a.csv", "_b.csv", "x/.é 1.csv", "x/y/_b.csv", "_z/c.tmp"]
EXPECTED_LISTING = [
    ("clinic", name.split("/")[-1], len(name.encode()) + 1) for name in FILE_NAMES
]


def test_tasks_list_and_copy_files_in_mounted_landing_zone(lake, monkeypatch):
    for name in FILE_NAMES:
        write_landing_lines(lake, f"clinic/{name}", name)
    monkeypatch.delattr(Location, "file_sizes")
    monkeypatch.delattr(Location, "copy_to")
    assert_rows(list_landed_files(lake.landing_zone, ["clinic"]), EXPECTED_LISTING)
    hidden_files = lake.hidden_files(CLINIC_CSV_FEED, "first")
    hidden_files.reveal()
    copied_names = ["visible-_b.csv", "x/visible-.é 1.csv", "x/y/visible-_b.csv"]
    assert [
        (hidden_files.copies / name).read_text().strip() for name in copied_names
    ] == FILE_NAMES[1:4]


def test_hadoop_fallback_returns_same_files_for_unmounted_landing_zone(
    lake, monkeypatch, caplog
):
    for name in FILE_NAMES:
        write_landing_lines(lake, f"clinic/{name}", name)
    hidden_files = lake.hidden_files(CLINIC_CSV_FEED, "first")
    with monkeypatch.context() as patch:
        patch.setattr(Location, "mounted_path", lambda _: None)
        assert_rows(
            list_landed_files(lake.landing_zone, ["hospital", "clinic"]),
            EXPECTED_LISTING,
        )
        assert "Cannot list landing folder 'hospital'" in caplog.text
        hidden_files.reveal()
    write_landing_lines(lake, "clinic/_b.csv", "repaired")
    hidden_files.reveal()
    assert (hidden_files.copies / "visible-_b.csv").read_text() == "repaired\n"
