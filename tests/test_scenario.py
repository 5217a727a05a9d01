"""One full refresh of a small invented landing, checked against hand-worked results."""

import pytest
from arenaloom.plans.warehouse import refresh_warehouse, table_counts
from tests.scenario import write_landing


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    return write_landing(spark, str(tmp_path_factory.mktemp("landing")))


@pytest.fixture(scope="module")
def wh(spark, landing, tmp_path_factory):
    return refresh_warehouse(spark, landing, target=str(tmp_path_factory.mktemp("warehouse")))


def test_row_counts(wh):
    counts = {r.table_name: r.row_count for r in table_counts(wh).collect()}
    assert counts == {"games": 2, "teams": 5, "players": 5, "tournaments": 4, "team_rosters": 2, "match_series": 3}


def test_teams_players_tournaments(wh):
    loc = {(r.team_name, r.game_id): r.location for r in wh.teams.collect()}
    assert loc == {("Blue Owl", "cs2"): "Europe", ("Idle Elk", "cs2"): None, ("Red Fox", "cs2"): "France",
                   ("Red Fox", "valorant"): "Asia", ("Grey Bat", "cs2"): None}
    players = {r.player_nickname: r for r in wh.players.collect()}
    assert players["bo"].curr_role == "igl" and players["bo"].birth_date is None
    assert players["ace"].curr_role == "" and players["ace"].status == "active"
    assert set(players) == {"ace", "bo", "dee", "eli", "fin"}
    weights = {(r.tournament_name, str(r.start_date)): str(r.tournament_weight) for r in wh.tournaments.collect()}
    assert weights == {("Night League", "2025-05-20"): "7.00", ("Harbor Cup", "2025-04-01"): "60.00",
                       ("Open Trials", "2024-05-01"): "10.50", ("Harbor Cup", "2024-04-01"): "100.00"}


def test_rosters(wh):
    r = {(x.player_nickname, x.is_substitute) for x in wh.team_rosters.collect()}
    assert r == {("bo", True), ("ace", False)}


def test_series_and_rejects(wh):
    t = {x.tournament_id: (x.tournament_name, x.start_date.year) for x in wh.tournaments.collect()}
    s = {x.series_lp_matchid: x for x in wh.match_series.collect()}
    assert set(s) == {"m1", "m2", "m4"}
    assert t[s["m1"].tournament_id] == ("Harbor Cup", 2025)
    assert t[s["m2"].tournament_id] == ("Harbor Cup", 2024)
    assert (s["m2"].team1_series_score, s["m2"].team2_series_score, s["m2"].is_forfeit) == (0, -1, True)
    assert s["m4"].series_winner_team_id is None
    assert str(s["m1"].series_date) == "2025-04-05 18:00:00"
    rejects = {(r.match2id, r.reject_reason) for r in wh.match_series_rejects.collect()}
    assert rejects == {("m5", "unknown_team"), ("m1", "bad_best_of"), ("m3", "unknown_tournament")}


def test_refresh_is_idempotent(spark, landing, wh, tmp_path):
    # A finished refresh is reused as it is; loading the same records into it again changes nothing.
    assert refresh_warehouse(spark, landing, target=wh.path).path == wh.path
    twice = refresh_warehouse(spark, landing, target=str(tmp_path / "again"), previous=wh.path)
    for name in ("games", "teams", "players", "tournaments", "team_rosters", "match_series"):
        a = wh.table(name)
        b = twice.table(name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
