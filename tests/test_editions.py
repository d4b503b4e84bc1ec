"""Tests for views over the published edition and recovery from interrupted publishes."""

from pathlib import Path

import pytest

from blotter.plans.marts.dashboard import (
    list_editions,
    recover_dashboard,
    republish_dashboard,
    retract_edition,
)
from blotter.plans.marts.live_views import define_dashboard_views
from blotter.plans.specs import load_spec_sql
from blotter.sources.editions import EditionStore
from tests.made_up import report
from tests.support import assert_matches_sql, assert_rows


def test_existing_views_read_newly_published_edition_across_sessions(
    spark, town, messy, tmp_path
):
    dashboard_dir = str(tmp_path / "an address")
    reader_session = spark.newSession()
    with pytest.raises(LookupError, match="No edition"):
        define_dashboard_views(spark, dashboard_dir)
    republish_dashboard(
        spark, town(city_street=[report("a")]).feeds.folder, dashboard_dir
    )
    assert define_dashboard_views(spark, dashboard_dir, "followed").count() == 6
    assert_rows(
        reader_session.table("followed.weather_trend_long").select("borough_name"),
        [("North Vale",)] * 4,
    )

    republish_dashboard(spark, messy, dashboard_dir, file_format="csv")
    for name in ("weather_trend_long", "forecast_change_range"):
        assert_matches_sql(
            reader_session.table(f"followed.{name}"), messy, load_spec_sql(name)
        )
    for category in ("Theft", "Violent", "Antisocial", "Other"):
        sql = f"SELECT * FROM ({load_spec_sql('seasonal_variation')}) WHERE category = '{category}'"
        assert_matches_sql(
            reader_session.table(f"followed.seasonal_variation_{category}"), messy, sql
        )


def write(editions: EditionStore, text: str) -> Path:
    with editions.draft() as edition:
        (edition / "table").create_file("rows", text)
    return Path(edition.path, "table", "rows")


@pytest.mark.parametrize("is_vacated", [False, True])
def test_recovery_completes_interrupted_publish(spark, tmp_path, is_vacated):
    editions = EditionStore(spark, tmp_path)
    write(editions, "first")
    editions.publish()
    write(editions, "second")
    if is_vacated:
        editions.unpublish()
    assert recover_dashboard(spark, str(tmp_path)).first().was_recovered
    assert (tmp_path / "exports" / "table" / "rows").read_text() == "second"

    mtimes_before = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}
    assert not recover_dashboard(spark, str(tmp_path)).first().was_recovered
    assert mtimes_before == {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")
    }


def test_recovery_skips_incomplete_and_corrupt_editions(spark, tmp_path):
    editions = EditionStore(spark, tmp_path)
    with pytest.raises(LookupError, match="no complete edition"):
        recover_dashboard(spark, str(tmp_path))
    write(editions, "sound")
    editions.publish()
    write(editions, "to be cut short for the test").write_text("to be")
    with pytest.raises(OSError), editions.draft():
        raise OSError("the cluster went away")
    editions.unpublish()
    recover_dashboard(spark, str(tmp_path))
    assert (tmp_path / "exports" / "table" / "rows").read_text() == "sound"


def test_recovery_replaces_truncated_published_edition(spark, tmp_path):
    editions = EditionStore(spark, tmp_path)
    published_file = tmp_path / "exports" / "table" / "rows"
    for text in ("first", "to be cut short for the test"):
        write(editions, text)
        editions.publish()
    published_file.write_text("to be")
    assert (
        recover_dashboard(spark, str(tmp_path)).first().was_recovered
        and published_file.read_text() == "first"
    )
    assert_rows(
        list_editions(spark, str(tmp_path)).drop("edition"),
        [("complete", True), ("damaged", False)],
    )
    published_file.write_text("")
    with pytest.raises(LookupError, match="no complete edition"):
        recover_dashboard(spark, str(tmp_path))


def test_retraction_rolls_back_to_previous_edition_and_survives_recovery(
    spark, tmp_path
):
    editions = EditionStore(spark, tmp_path)
    published_file = tmp_path / "exports" / "table" / "rows"
    for text in ("right", "wrong"):
        write(editions, text)
        editions.publish()
    editions_df = retract_edition(spark, str(tmp_path), "loaded in error")
    assert_rows(editions_df.drop("edition"), [("complete", True), ("retracted", False)])
    assert not recover_dashboard(spark, str(tmp_path)).first().was_recovered
    with pytest.raises(LookupError, match="to go back to"):
        retract_edition(spark, str(tmp_path), "the only one left")
    assert published_file.read_text() == "right"
    write(editions, "corrected")
    editions.publish()
    assert published_file.read_text() == "corrected"
