from __future__ import annotations

import os
from datetime import UTC, datetime

import numpy as np
import pytest

from starloom.music import (
    activity,
    dimensions,
    downgrade_risk,
    exports,
    lookup_tables,
    queries,
)
from starloom.music.sessions import update_sessions_from_files
from starloom.music.tables import LISTEN_LOG, LOG_RECORD_SCHEMA, SONG_CATALOG
from tests.awkward_data import make_event, song, write_lines
from tests.support import get_data_dir, make_df, collect_sorted_rows, run_sql


def test_lookup_tables_load_idempotently_and_return_expected_rows(spark, tmp_path):
    events = [
        make_event(4, session_id=338),
        make_event(9, session_id=338, song="Later"),
        make_event(2),
        make_event(1),
    ]
    log_df = make_df(spark, events, LISTEN_LOG.columns)
    items = lookup_tables.SessionItems(spark, str(tmp_path / "items"))
    playlists = lookup_tables.SessionPlaylists(spark, str(tmp_path / "playlists"))
    listeners = lookup_tables.SongListeners(spark, str(tmp_path / "listeners"))
    for table in [items, playlists, listeners]:
        assert collect_sorted_rows(table.load(log_df)) == collect_sorted_rows(
            table.load(log_df)
        )

    assert collect_sorted_rows(items.song_at()) == [(338, 4, "Ann", "Later", 229.6)]
    assert [row.item_in_session for row in playlists.playlist().collect()] == [1, 2]
    assert collect_sorted_rows(listeners.listeners("Tide")) == [
        ("Tide", 10, "Kim", "Ode")
    ]


def test_merge_users_updates_only_level_for_existing_user(spark, tmp_path):
    for event in [
        make_event(1),
        make_event(2, level="paid", last_name="Ray"),
        make_event(1),
    ]:
        users_df = dimensions.merge_users(
            spark, str(tmp_path), make_df(spark, [event], LOG_RECORD_SCHEMA)
        )
    assert collect_sorted_rows(users_df) == [(10, "Kim", "Ode", "F", "paid")]


def test_merge_songs_does_not_update_existing_song(spark, tmp_path):
    for batch in [[song(1, year=None)], [song(2), song(3, song_id=None)]]:
        catalog_df = make_df(spark, batch, SONG_CATALOG.columns)
        songs_df = dimensions.merge_songs(spark, str(tmp_path), catalog_df)
    assert collect_sorted_rows(songs_df) == [("S1", "Tide", "A1", None, 229.6)]


def test_sessions_include_late_arriving_files(spark, tmp_path):
    log_dir = tmp_path / "log"
    table_dir = str(tmp_path / "sessions")
    write_lines(
        log_dir / "b.json", [make_event(5, level=None), make_event(3, page="Home")]
    )
    update_sessions_from_files(spark, str(log_dir), table_dir)

    os.utime(write_lines(log_dir / "a.json", [make_event(1, level="paid")]), (1e9, 1e9))
    write_lines(log_dir / "c.json", [make_event(2), make_event(4, user_id="")])
    sessions_df = update_sessions_from_files(
        spark, str(log_dir), table_dir, files_per_batch=1
    )

    start_time, end_time = (
        datetime(2018, 12, 31, hour, 0, 0, 123_000, UTC) for hour in (1, 5)
    )
    assert collect_sorted_rows(sessions_df) == [
        ("10", 182, start_time, end_time, 4, 3, None)
    ]


def test_consolidated_csv_quotes_all_fields(spark, tmp_path):
    for subdir, events in [
        ("a", [make_event(1, gender=None)]),
        ("b/c", [make_event(2, artist=""), make_event(3)]),
    ]:
        exports.DAILY_CSV.write(
            make_df(spark, events, LOG_RECORD_SCHEMA), str(tmp_path / "in" / subdir)
        )
    result = exports.consolidate_event_csv(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )

    assert result.rows_written == result.events.count() == 2
    csv_text = "".join(path.read_text() for path in (tmp_path / "out").glob("*.csv"))
    assert '"artist","first_name",' in csv_text
    assert (
        '"Ann","Kim","","1","Ode","229.6","free","Port, Old, QZ","182","Tide","10"\n'
        in csv_text
    )


def test_export_includes_unknown_and_missing_fields(spark, tmp_path):
    write_lines(
        tmp_path / "in/a.json", [{"line_id": 1, "length": 3, "device": {"os": "x"}}]
    )
    exported_df = exports.export_events_as_csv(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    assert collect_sorted_rows(exported_df.select("length", "song", "device")) == [
        (3.0, None, '{"os":"x"}')
    ]


def test_count_titles_treats_each_line_as_one_title(spark, tmp_path):
    path = write_lines(tmp_path / "titles.txt", ["Low Tide", "low tide", "Low Tide"])
    assert collect_sorted_rows(activity.count_titles_in_files(spark, path)) == [
        ("Low Tide", 2, "low tide", 3),
        ("low tide", 1, "low tide", 3),
    ]


def test_home_visit_periods_registers_sql_views(spark, awkward_dir):
    periods_df = queries.home_visit_periods(spark, awkward_dir)
    joined_df = spark.sql(
        "SELECT * FROM home_visit_periods JOIN listen_log USING (line_id)"
    )
    assert joined_df.count() == periods_df.count() > 0


def test_approx_listener_counts_are_within_tolerance(spark, awkward_dir):
    exact_sql = """
        SELECT artist, count(*) AS plays, count(DISTINCT user_id) AS listeners FROM listen_log
        WHERE page = 'NextSong' AND artist IS NOT NULL AND user_id <> '' GROUP BY artist
    """
    for data_dir in [awkward_dir, get_data_dir("sf0.1")]:
        exact_counts = {
            row["artist"]: row for row in run_sql(exact_sql, data_dir).to_pylist()
        }
        estimates = collect_sorted_rows(
            queries.approx_listeners_per_artist(spark, data_dir)
        )
        assert len(estimates) == len(exact_counts)
        for artist, plays, listeners in estimates:
            assert plays == exact_counts[artist]["plays"]
            assert listeners == pytest.approx(
                exact_counts[artist]["listeners"], rel=0.05, abs=2
            )


class TestDowngradeRisk:
    ACTIVITY = "downgraded boolean, plays bigint, dislikes bigint, errors bigint"

    @staticmethod
    def risks_by_newtons_method(counts: np.ndarray, labels: np.ndarray) -> np.ndarray:
        design_matrix = np.column_stack([np.ones(len(counts)), np.log1p(counts)])
        l2_penalty = np.diag([0, 0.01, 0.01, 0.01])
        weights = np.zeros(4)
        for _ in range(50):
            risks = 1 / (1 + np.exp(-design_matrix @ weights))
            gradient = (
                design_matrix.T @ (risks - labels) / len(counts) + l2_penalty @ weights
            )
            hessian = (
                design_matrix.T * (risks * (1 - risks)) @ design_matrix / len(counts)
                + l2_penalty
            )
            weights -= np.linalg.solve(hessian, gradient)
        return risks

    def test_matches_reference_solver(self, spark):
        data_dir = get_data_dir("sf0.01")
        users_pdf = run_sql(
            """
            SELECT user_id,
                   count(*) FILTER (NOT early AND page = 'Submit Downgrade') > 0 AS outcome,
                   count(*) FILTER (early AND page = 'NextSong') AS plays,
                   count(*) FILTER (early AND page = 'Dislike') AS dislikes,
                   count(*) FILTER (early AND page = 'Error') AS errors
            FROM (SELECT *, epoch_ms(ts) < '2018-12-10' AS early FROM listen_log)
            WHERE user_id <> '' GROUP BY user_id HAVING bool_or(early) ORDER BY user_id
            """,
            data_dir,
        ).to_pandas()
        user_ids, labels, risks = zip(
            *collect_sorted_rows(queries.downgrade_risk_model(spark, data_dir))
        )

        assert (list(user_ids), list(labels)) == (
            list(users_pdf.user_id),
            list(users_pdf.outcome),
        )
        expected_risks = self.risks_by_newtons_method(
            users_pdf.iloc[:, 2:].to_numpy(), np.array(labels)
        )
        assert risks == pytest.approx(expected_risks, abs=1e-6)

    def test_handles_constant_features_and_perfect_separation(self, spark, tmp_path):
        rows = sorted(
            [(False, 0, 3, 0), (False, 1, 3, 0), (False, 1, 3, 0), (True, 900, 3, 0)]
        )
        activity_df = make_df(spark, rows, self.ACTIVITY)
        downgrade_risk.fit_model(activity_df, str(tmp_path))
        risks = [
            row[-1]
            for row in collect_sorted_rows(
                downgrade_risk.score(activity_df, str(tmp_path))
            )
        ]
        training_data = np.array(rows)
        expected_risks = self.risks_by_newtons_method(
            training_data[:, 1:], training_data[:, 0]
        )
        assert risks == pytest.approx(expected_risks, abs=1e-6)

    @pytest.mark.parametrize("outcome", [False, True])
    def test_single_class_training_data_gives_risk_equal_to_label(
        self, spark, tmp_path, outcome
    ):
        activity_df = make_df(
            spark, [(outcome, 1, 0, 0), (outcome, 9, 2, 0)], self.ACTIVITY
        )
        downgrade_risk.fit_model(activity_df, str(tmp_path))
        assert (
            collect_sorted_rows(
                downgrade_risk.score(activity_df, str(tmp_path)).select("risk")
            )
            == [(outcome,)] * 2
        )
