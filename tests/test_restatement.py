"""Tests for diffing two table versions and for the restatement job that does so for a calendar refresh."""

from openbell.jobs import restate
from openbell.jobs.workspace import Workspace
from openbell.operators.differences import compare_columns
from tests.support import (
    DEFAULT_LISTING,
    index_by_key,
    write_input_folder,
    read_latest_version,
    table,
)

METRIC_COLUMNS = [
    "n_old",
    "n_new",
    "n_matched",
    "n_filled",
    "n_emptied",
    "n_changed",
    "max_change",
]


def test_compare_columns_reports_all_change_types(spark, either_size):
    schema = "year int; key int; a double; b int"
    old_rows = [
        (1, 1, None, 1),
        (1, 2, 1.0, 1),
        (1, 3, 1.0, None),
        (1, 4, 1.0, 7),
        (1, 5, 1.0, 1),
        (2, 6, 1.0, 1),
    ]
    new_rows = [
        (1, 1, 2.0, 1),
        (1, 2, None, 3),
        (1, 3, 1 + 1e-12, None),
        (1, 4, 0.5, 1),
        (1, 7, 9.0, 9),
        (3, 8, 1.0, 1),
    ]
    changes_df = compare_columns(
        table(spark, schema, old_rows),
        table(spark, schema, new_rows),
        ["key"],
        ["a", "b"],
        ["year"],
    )
    assert {row[:2]: row[2:] for row in changes_df.collect()} == {
        (1, "a"): (5, 5, 4, 1, 1, 1, 0.5),
        (1, "b"): (5, 5, 4, 0, 0, 2, 6),
        **dict.fromkeys([(2, "a"), (2, "b")], (1, 0, 0, 0, 0, 0, 0)),
        **dict.fromkeys([(3, "a"), (3, "b")], (0, 1, 0, 0, 0, 0, 0)),
    }


def test_restatement_without_pages_reports_no_changes_and_writes_no_study_tables(
    spark, tmp_path
):
    listings = [
        DEFAULT_LISTING,
        DEFAULT_LISTING | {"listing_id": 2, "ticker": "BB", "offer_price": None},
    ]
    workspace = Workspace(
        spark,
        write_input_folder(tmp_path / "in", listings=listings),
        str(tmp_path / "out"),
    )
    changes = index_by_key(
        workspace.run(restate.restate_feature_table), "column_name", *METRIC_COLUMNS
    )
    assert list(changes.values()) == [(1, 1, 1, 0, 0, 0, 0)] * 39
    versions_df = read_latest_version(spark, tmp_path / "out/restatement/versions")
    assert index_by_key(
        versions_df, "version", "rows_written", "incomplete_dropped"
    ) == {"old": (1, 1), "new": (1, 1)}
    assert restate.get_version_table(workspace, "new").read_only(2021).count() == 1
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["restatement"]
