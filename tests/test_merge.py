"""Merge rules: first row, last non-NULL fold, patch, overwrite and insert-if-absent."""

from arenaloom.operators import merge as M


def test_keep_first_and_fold(spark):
    df = spark.createDataFrame(
        [("a", 3, "x", None), ("a", 1, None, "p"), ("a", 2, "", None), ("b", 5, None, None)],
        "k string, src_seq bigint, region string, location string",
    )
    first = {r.k: r.src_seq for r in M.keep_first(df, ["k"]).collect()}
    assert first == {"a": 1, "b": 5}
    folded = {r.k: (r.region, r.location) for r in M.fold_last_non_null(df, ["k"], ["region", "location"]).collect()}
    assert folded == {"a": ("x", "p"), "b": (None, None)}


def test_patch_keeps_ids_and_patches_non_null(spark):
    target = spark.createDataFrame(
        [(10, "Red Fox", "cs2", "Europe", "Paris", False), (11, "Blue Owl", "cs2", "Europe", None, True)],
        "team_id bigint, team_name string, game_id string, region string, location string, is_disbanded boolean",
    )
    incoming = spark.createDataFrame(
        [("Red Fox", "cs2", None, "", None), ("Blue Owl", "cs2", "Asia", None, None), ("New One", "cs2", None, None, None)],
        "team_name string, game_id string, region string, location string, is_disbanded boolean",
    )
    out = {r.team_name: r for r in M.patch(target, incoming, ["team_name", "game_id"], "team_id",
                                           ["region", "location", "is_disbanded"], {"is_disbanded": False}).collect()}
    assert (out["Red Fox"].team_id, out["Red Fox"].region, out["Red Fox"].location) == (10, "Europe", "")
    assert (out["Blue Owl"].region, out["Blue Owl"].is_disbanded) == ("Asia", True)
    assert out["New One"].is_disbanded is False and out["New One"].team_id > 0


def test_overwrite_and_insert_if_absent(spark):
    target = spark.createDataFrame([("m1", 7, 1), ("m2", 8, 2)], "id string, winner bigint, rid bigint")
    incoming = spark.createDataFrame([("m1", None, 99), ("m3", 5, 98)], "id string, winner bigint, rid bigint")
    out = {r.id: (r.winner, r.rid) for r in M.overwrite(target, incoming, ["id"], keep=["rid"]).collect()}
    assert out == {"m1": (None, 1), "m2": (8, 2), "m3": (5, 98)}
    games = spark.createDataFrame([("cs2", "old")], "game_id string, game_name string")
    new = spark.createDataFrame([("cs2", "new"), ("lol", "League")], "game_id string, game_name string")
    assert sorted(tuple(r) for r in M.insert_if_absent(games, new, ["game_id"]).collect()) == [("cs2", "old"), ("lol", "League")]
