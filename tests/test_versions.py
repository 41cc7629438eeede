"""Tests that long-running streams access only the versions they need. All tap IDs are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tapledger.folders import matching
from tapledger.sinks import versions
from tapledger.sinks.merged_tables import MergedTable
from tapledger.sinks.versions import (
    COMPLETE_MARKER,
    list_complete_versions,
    new_version,
    iter_versions_newest_first,
    get_latest_version,
)
from tapledger.sources.schemas import SCHEMAS
from tapledger.streaming.tap_backlog import Backlog
from tests.support import make_arrow_table, at, make_df, values


def write_version(
    store: str, number: int, label: object, *tap_ids: str, complete: bool = True
) -> None:
    version_dir = Path(store, f"{number:08d}-{label}-{'a' if complete else 'b'}")
    version_dir.mkdir(parents=True)
    if tap_ids:
        pq.write_table(
            make_arrow_table("tap_temp", [{"tapid": key} for key in tap_ids]),
            version_dir / "rows.parquet",
        )
    if complete:
        (version_dir / COMPLETE_MARKER).touch()


@pytest.fixture
def markers_sought(monkeypatch) -> list[str]:
    """Record the completion marker paths looked up through existence checks or glob patterns."""
    marker_paths = []
    original_exists = versions.exists

    def spy_exists(spark, path):
        marker_paths.append(path)
        return original_exists(spark, path)

    def spy_matching(spark, pattern):
        matched_paths = matching(spark, pattern)
        marker_paths.extend(
            path for path in matched_paths if path.endswith(COMPLETE_MARKER)
        )
        return matched_paths

    monkeypatch.setattr(versions, "exists", spy_exists)
    monkeypatch.setattr(versions, "matching", spy_matching)
    return marker_paths


def test_glob_preserves_special_characters_in_filenames(spark, tmp_path):
    names = ["a b", "a,b", "line\nbreak", "100%", "[x]"]
    for name in names:
        (tmp_path / name).touch()
    assert matching(spark, f"{tmp_path}/*") == sorted(
        f"file:{tmp_path}/{name}" for name in names
    )
    assert (
        matching(spark, f"{tmp_path}/none")
        == matching(spark, f"{tmp_path}/none/*")
        == []
    )


def test_skips_incomplete_versions_and_unrelated_directories(spark, out):
    assert get_latest_version(spark, out) is None
    for number, complete in [(1, True), (2, False), (2, True), (3, False)]:
        write_version(out, number, "step", complete=complete)
    Path(out, "_notes").mkdir()
    assert [version.number for version in iter_versions_newest_first(spark, out)] == [
        2,
        1,
    ]
    assert (
        list(iter_versions_newest_first(spark, out))
        == list_complete_versions(spark, out)[::-1]
    )
    with new_version(spark, out, "step") as version_dir:
        assert get_latest_version(spark, out).number == 2
    assert get_latest_version(spark, out) == versions.Version(
        3, "step", f"file:{version_dir.path}"
    )


def test_backlog_marker_lookups_are_bounded_for_long_journal(
    spark, out, markers_sought
):
    for number in range(513):
        write_version(f"{out}/journal", number, 1)
        write_version(f"{out}/waiting", number, "waiting00000000")
    write_version(f"{out}/journal", 255, 256, "early")
    write_version(f"{out}/journal", 511, 256, "later")
    write_version(f"{out}/journal", 511, 256, "waits", complete=False)
    write_version(f"{out}/journal", 513, 1, "waits", complete=False)

    backlog = Backlog(spark, out)
    queued = [
        {"tapid": key, "oper_id": 1, "server_dttm": at("03-12")}
        for key in ("early", "later", "waits")
    ]
    backlog.record(make_df(spark, "tap_temp", queued), 513)
    assert values(backlog.waiting(), "tapid") == ["waits"]
    assert len(markers_sought) <= 10


def test_merged_table_skips_versions_before_latest_full_version(
    spark, out, markers_sought
):
    for number in range(500):
        write_version(out, number, "changes")
    write_version(out, 500, "changes", "superseded")
    write_version(out, 501, "full", "a")
    write_version(out, 502, "full", "unfinished", complete=False)
    write_version(out, 502, "changes", "b")
    assert values(
        MergedTable(spark, out, SCHEMAS["tap_temp"], lambda df: df).read(), "tapid"
    ) == ["a", "b"]
    assert len(markers_sought) == 3
