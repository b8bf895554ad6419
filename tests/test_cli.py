"""End-to-end CLI tests, from bootstrapping a warehouse with a dataset to queries and exports."""

import json

import pytest

from tests.compare import assert_matches_sql, run_sql
from tests.helpers import values
from tickvault import cli
from tickvault.plans import assets_sql, changes_sql, trends_sql


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_command(*args):
        output_dir = str(tmp_path_factory.mktemp("cli") / "result")
        cli.main([*args, "--output", output_dir])
        return spark.read.parquet(output_dir)

    return run_command


@pytest.fixture
def folder(warehouse, awkward_dir):
    cli.main(["setup", warehouse.folder, "--dataset", awkward_dir])
    return warehouse.folder


def test_reads_single_asset_or_series(run, folder, awkward_dir):
    actual_df = run(
        "asset", folder, "hot", "--as-of", "2024-05-01T02:00:00+02:00"
    ).select("seq")
    expected_sql = (
        f"SELECT seq FROM ({assets_sql.VERSIONS_ON_MAY_FIRST}) WHERE asset_id = 'hot'"
    )
    assert_matches_sql(actual_df, f"{expected_sql} AND NOT is_deleted", awkward_dir)

    series_filter = "asset_id = 'hot' AND data_source_id = 'big'"
    actual_df = run("series", folder, "hot", "big", "--to-date", "2024-05-01").select(
        "point_id"
    )
    expected_sql = f"SELECT point_id FROM timeseries WHERE {series_filter} AND ts <= '2024-05-01 00:00:00Z'"
    assert_matches_sql(actual_df, f"{expected_sql} AND NOT is_deleted", awkward_dir)

    expected_sql = f"SELECT avg_close FROM ({trends_sql.TRENDS}) WHERE {series_filter}"
    actual_df = run("trend", folder, "--asset-id", "hot", "--data-source-id", "big")
    assert_matches_sql(actual_df.select("avg_close"), expected_sql, awkward_dir)
    actual_df = run("compare", folder, "a", "hot", "big")
    assert_matches_sql(
        actual_df.selectExpr("b_avg_close AS avg_close"), expected_sql, awkward_dir
    )


def test_deleted_asset_returns_tombstone_on_request(run, folder, awkward_dir):
    tombstone, *_ = run_sql(
        f"FROM ({assets_sql.CURRENT_VERSIONS}) WHERE is_deleted AND asset_id > 'a'",
        awkward_dir,
    )[1]
    asset_id = tombstone["asset_id"]
    assert run("asset", folder, asset_id).isEmpty()
    assert values(run("asset", folder, asset_id, "--tombstone"), "seq") == [
        tombstone["seq"]
    ]
    assert values(
        run("query", "current_version", awkward_dir, "--asset-id", asset_id), "seq"
    ) == [tombstone["seq"]]
    assert json.loads(*values(run("call-tool", "get_asset", folder, asset_id), "body"))[
        "isDeleted"
    ]


def test_query_accepts_parameters_as_options(run, awkward_dir):
    actual_df = run("query", "list_assets", awkward_dir, "--instrument-class", "crypto")
    assert_matches_sql(
        actual_df,
        f"{assets_sql.ASSET_LIST} AND instrument_class = 'crypto'",
        awkward_dir,
    )


def test_in_place_repair_preserves_previous_commit(run, folder, awkward_dir):
    run("repair-history", folder, "--in-place")
    repaired_df = run("table", folder, "assets").select("seq", "valid_to")
    assert_matches_sql(
        repaired_df,
        f"SELECT seq, valid_to FROM ({changes_sql.REPAIRED_HISTORY})",
        awkward_dir,
    )
    previous_df = run("table", folder, "assets", "--commit", "1").select(
        "seq", "valid_to"
    )
    assert_matches_sql(previous_df, "SELECT seq, valid_to FROM assets", awkward_dir)


def test_exports_source_registry(folder, tmp_path):
    cli.main(["export", "sources", folder, str(tmp_path / "out")])
    lines = [
        line
        for part in (tmp_path / "out").glob("part-*")
        for line in part.read_text().splitlines()
    ]
    entry = {
        "name": "Feed",
        "type": None,
        "baseUrl": None,
        "registeredAt": "2024-01-01T00:00:00+00:00",
    }
    assert len(lines) == 3 and {"dataSourceId": "idle", **entry} in map(
        json.loads, lines
    )


def test_invalid_argument_error_lists_valid_choices(folder, capsys):
    with pytest.raises(SystemExit):
        cli.main(["table", folder, "trends"])
    assert "assets, datasources, timeseries" in capsys.readouterr().err
