"""Entity resolution: matching match records to tournaments and teams by name and date.

Every lookup the source system made row by row is one set-based join here:

* tournament labels are expanded to ranked candidate names once per distinct
  (game, label, day) probe, joined to the tournaments on (game, name) and reduced
  with a single ``min_by``; the result joins back to the matches;
* opponents join the teams on (game, exact name), one left join per side.

Probing distinct (game, label, day) triples first keeps a hot label (a recurring
circuit can carry a large share of all matches) from turning into a hot join key.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenaloom import settings
from arenaloom.functions import entities as E
from arenaloom.functions import opponents as O
from arenaloom.functions.text import clean_name, strip
from arenaloom.operators.filters import finished_matches


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a lambda over one Column).

    Inside higher-order functions Spark does not share repeated subexpressions, so a
    value used several times is bound through a one-element ``transform`` instead.
    """
    return F.get(F.transform(F.array(value), body), 0)


def _add_if_new(cands: Column, name: Column) -> Column:
    return _let(
        name,
        lambda n: F.when(n.isNotNull() & (n != "") & ~F.array_contains(cands, n), F.array_append(cands, n)).otherwise(cands),
    )


def name_candidates(label: Column, patterns: list[str] | None = None) -> Column:
    """Ranked base names of a cleaned tournament label (array, rank = position).

    Rank 0 is the label itself and the first base.  Each suffix rule is applied once, in
    order, ignoring case; a rule that leaves non-empty text makes that text the new base
    and a candidate.  After every rule the base's stripped text before its first ':' and
    before its first ' - ' are added.  Empties and repeats are skipped.

    Built as one ``aggregate`` over the rule numbers, so the expression grows linearly
    with the rules; inside it a CASE picks the rule's regex (every pattern a literal,
    compiled once per task) and each intermediate value is bound once.
    """
    patterns = settings.STAGE_SUFFIX_PATTERNS if patterns is None else patterns
    rule_ids = F.array(*[F.lit(i) for i in range(len(patterns))])
    start = F.struct(label.alias("base"), F.array(label).alias("cands"))

    def step(acc: Column, rule: Column) -> Column:
        replaced = None
        for i, p in enumerate(patterns):
            r = F.regexp_replace(acc["base"], F.lit("(?iU)" + p), F.lit(""))
            replaced = F.when(rule == i, r) if replaced is None else replaced.when(rule == i, r)

        def after_cut(cut: Column) -> Column:
            changed = (cut != acc["base"]) & (cut != "")
            state = F.struct(
                F.when(changed, cut).otherwise(acc["base"]).alias("base"),
                F.when(changed, _add_if_new(acc["cands"], cut)).otherwise(acc["cands"]).alias("cands"),
            )
            return _let(state, add_prefixes)

        def add_prefixes(st: Column) -> Column:
            base = st["base"]
            before_colon = F.when(base.contains(":"), strip(F.substring_index(base, ":", 1)))
            before_dash = F.when(base.contains(" - "), strip(F.substring_index(base, " - ", 1)))
            cands = _let(_add_if_new(st["cands"], before_colon), lambda c: _add_if_new(c, before_dash))
            return F.struct(base.alias("base"), cands.alias("cands"))

        return _let(strip(replaced), after_cut)

    return F.when(
        label.isNotNull() & (label != ""), F.aggregate(rule_ids, start, step)["cands"]
    )


def match_label(tournament: Column | str) -> Column:
    """Cleaned tournament label of a match; NULL when empty after cleaning."""
    return F.nullif(clean_name(tournament), F.lit(""))


def _labelled(matches: DataFrame) -> DataFrame:
    """Matches with their cleaned ``label``, which prepared matches already have."""
    return matches if "label" in matches.columns else matches.withColumn("label", match_label("tournament"))


def label_candidates(matches: DataFrame) -> DataFrame:
    """One row per distinct cleaned label and candidate: (label, rank, candidate)."""
    labels = _labelled(matches).select("label").where("label IS NOT NULL").distinct()
    return labels.select(
        "label", F.posexplode(name_candidates(F.col("label"))).alias("rank", "candidate")
    )


def _probes(matches: DataFrame) -> DataFrame:
    return (
        _labelled(matches).select("game_id", "label", "series_day")
        .where(F.col("label").isNotNull() & F.col("series_day").isNotNull())
        .distinct()
    )


def tournament_hits(matches: DataFrame, tournaments: DataFrame, *carried: str) -> DataFrame:
    """Every tournament that a distinct (game_id, label, series_day) probe may mean.

    Returns the probe, tournament_id, covers, candidate_rank, ``fit`` (the smallest is the best hit) and the
    tournaments' columns ``carried``.
    """
    probes = _probes(matches)
    # Candidates are expanded once per distinct label, then attached to the probes.
    cands = label_candidates(probes).withColumnRenamed("rank", "candidate_rank")
    exploded = probes.join(cands, "label", "inner")
    t = tournaments.select(
        "game_id",
        F.col("tournament_name").alias("candidate"),
        "tournament_id",
        "start_date",
        "end_date",
        *carried,
    ).where(F.col("start_date").isNotNull())
    j = exploded.join(t, ["game_id", "candidate"], "inner")
    covers = F.coalesce(
        (F.col("start_date") <= F.col("series_day")) & (F.col("series_day") <= F.col("end_date")),
        F.lit(False),
    )
    j = j.withColumn("covers", covers).where(F.col("covers") | (F.col("candidate_rank") == 0))
    order = F.struct(
        (~F.col("covers")).alias("not_covers"),
        F.col("candidate_rank"),
        F.abs(F.datediff("series_day", "start_date")).alias("distance"),
        F.col("start_date"),
    )
    return j.select("game_id", "label", "series_day", "tournament_id", "covers", "candidate_rank", order.alias("fit"), *carried)


def resolve_tournament_probes(matches: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Resolve each distinct (game_id, label, series_day) probe to a tournament.

    The first candidate (by rank) with a same-game, same-name tournament covering the
    day wins, latest start first; failing that, candidate 0 only, nearest start date,
    earlier start on ties.  Returns game_id, label, series_day, tournament_id,
    matched_by, candidate_rank.
    """
    best = F.min_by(F.struct("tournament_id", "covers", "candidate_rank"), "fit")
    return (
        tournament_hits(matches, tournaments)
        .groupBy("game_id", "label", "series_day")
        .agg(best.alias("b"))
        .select(
            "game_id",
            "label",
            "series_day",
            F.col("b.tournament_id").alias("tournament_id"),
            F.when(F.col("b.covers"), "interval").otherwise("nearest").alias("matched_by"),
            F.col("b.candidate_rank").alias("candidate_rank"),
        )
    )


def resolve_tournament(matches: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Matches with tournament_id, matched_by and candidate_rank added (NULL when unresolved)."""
    resolved = resolve_tournament_probes(matches, tournaments)
    return _labelled(matches).join(resolved, ["game_id", "label", "series_day"], "left")


def tournament_interval_join(matches: DataFrame, tournaments: DataFrame) -> DataFrame:
    """For each match, the same-named tournament covering its day (cleaned label only, no
    candidates); the latest start wins.  Returns src_seq, tournament_id."""
    probes = _probes(matches)
    t = tournaments.select(
        "game_id", F.col("tournament_name").alias("label"), "tournament_id", "start_date", "end_date"
    )
    j = probes.join(t, ["game_id", "label"], "inner").where(
        (F.col("start_date") <= F.col("series_day")) & (F.col("series_day") <= F.col("end_date"))
    )
    best = j.groupBy("game_id", "label", "series_day").agg(
        F.max_by("tournament_id", "start_date").alias("tournament_id")
    )
    m = _labelled(matches).where(F.col("label").isNotNull())
    return m.join(best, ["game_id", "label", "series_day"], "left").select("src_seq", "tournament_id")


def tournament_nearest_join(matches: DataFrame, tournaments: DataFrame) -> DataFrame:
    """For each match, the same-named tournament whose start is nearest its day, in either
    direction; ties go to the earlier start.  Returns src_seq, tournament_id."""
    probes = _probes(matches)
    t = tournaments.select(
        "game_id", F.col("tournament_name").alias("label"), "tournament_id", "start_date"
    ).where(F.col("start_date").isNotNull())
    j = probes.join(t, ["game_id", "label"], "inner")
    order = F.struct(F.abs(F.datediff("series_day", "start_date")), F.col("start_date"))
    best = j.groupBy("game_id", "label", "series_day").agg(
        F.min_by("tournament_id", order).alias("tournament_id")
    )
    m = _labelled(matches).where(F.col("label").isNotNull())
    return m.join(best, ["game_id", "label", "series_day"], "left").select("src_seq", "tournament_id")


def opponent_columns(matches: DataFrame) -> DataFrame:
    """Adds the parsed opponent fields: opponents_ok, entry counts, names and raw score values."""
    # Values used several times are columns of their own: inside conditions Spark would work them out each time.
    v, o1, o2 = F.col("_opp"), F.col("_opp1"), F.col("_opp2")
    m = matches.withColumns({"_opp": O.parse_json("match2opponents"), "_best_of": O.parse_json("bestof")})
    m = m.withColumns({"_opp1": O.opponent(v, "$[0]"), "_opp2": O.opponent(v, "$[1]"), "_count": O.list_size(v)})
    # One function for both sides: written out twice, the generated code is too long for Java to compile.
    side = F.transform(F.array(o1, o2), lambda o: F.struct(O.name_of(o).alias("name"), O.score_value(o["score"]).alias("score")))
    s1, s2 = F.get("_sides", F.lit(0)), F.get("_sides", F.lit(1))
    return m.withColumn("_sides", side).withColumns(
        {
            "opp_is_list": F.col("_count").isNotNull(),
            "opp_count": F.coalesce("_count", F.lit(0)),
            "opp1_is_object": o1.isNotNull(),
            "opp2_is_object": o2.isNotNull(),
            "name_1": s1["name"],
            "name_2": s2["name"],
            "score_1": F.to_json(o1["score"]),
            "score_2": F.to_json(o2["score"]),
            "team1_series_score": s1["score"],
            "team2_series_score": s2["score"],
            "best_of": O.best_of_value(F.col("_best_of")),
        }
    ).drop("_opp", "_opp1", "_opp2", "_count", "_sides", "_best_of")


def resolve_opponents(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Attach team1_id / team2_id: the team of the same game whose name equals the cleaned
    opponent name exactly.  Never creates a team.  Expects ``opponent_columns`` output."""
    t = teams.select("game_id", "team_name", "team_id")
    t1 = t.withColumnsRenamed({"team_name": "name_1", "team_id": "team1_id"})
    t2 = t.withColumnsRenamed({"team_name": "name_2", "team_id": "team2_id"})
    return matches.join(t1, ["game_id", "name_1"], "left").join(t2, ["game_id", "name_2"], "left")


SERIES_COLUMNS = [
    "series_lp_matchid",
    "tournament_id",
    "game_id",
    "series_date",
    "team1_id",
    "team2_id",
    "team1_series_score",
    "team2_series_score",
    "series_winner_team_id",
    "best_of",
    "is_forfeit",
    "tier",
]


def prepare_matches(
    raw_matches: DataFrame, games: DataFrame, as_of: _dt.datetime = settings.AS_OF_INSTANT
) -> DataFrame:
    """One pass over the raw match records: finished matches with their UTC time, cleaned
    label and parsed opponents, scores and best-of.  Everything later joins against this,
    so it is worth writing once when the records are large."""
    m = finished_matches(raw_matches, games, as_of).withColumn("label", match_label("tournament"))
    return opponent_columns(m).select(
        "src_seq", "match2id", "game_id", "game_order", "fetched_at", "series_ts", "series_day", "label",
        "tournament", "winner", "walkover", "tier", "opp_is_list", "opp_count", "opp1_is_object",
        "opp2_is_object", "name_1", "name_2", "team1_series_score", "team2_series_score", "best_of",
    )


def reject_reason(tournament_id: Column, team1_id: Column, team2_id: Column) -> Column:
    """The first reason to reject a prepared match that resolves to these ids; NULL if there is none."""
    named_1 = F.coalesce(F.col("name_1") != "", F.lit(False))
    named_2 = F.coalesce(F.col("name_2") != "", F.lit(False))
    return (
        F.when(strip(F.coalesce(F.col("match2id"), F.lit(""))) == "", "missing_id")
        .when(F.col("series_ts").isNull(), "bad_date")
        .when(tournament_id.isNull(), "unknown_tournament")
        .when(~F.col("opp_is_list") | (F.col("opp_count") < 2), "bad_opponents")
        .when((named_1 & team1_id.isNull()) | (named_2 & team2_id.isNull()), "unknown_team")
        .when(~(named_1 & named_2 & F.col("opp1_is_object") & F.col("opp2_is_object")), "bad_opponents")
        .when(F.col("best_of").isNull(), "bad_best_of")
    )


def validate_matches(prepared: DataFrame, teams: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Resolve prepared matches against teams and tournaments and give each its series row
    or the first reason it is rejected.  See ``normalize_matches``."""
    return judge_matches(resolve_opponents(resolve_tournament(prepared, tournaments), teams))


def judge_matches(m: DataFrame, *carried: str) -> DataFrame:
    """The series row of each resolved match, or the first reason it is rejected, and the columns ``carried``."""
    match_id = strip(F.coalesce(F.col("match2id"), F.lit("")))
    reason = reject_reason(F.col("tournament_id"), F.col("team1_id"), F.col("team2_id"))
    m = m.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    side = E.winner_side("winner")
    accepted = {
        "tournament_id": F.col("tournament_id"),
        "series_date": F.col("series_ts"),
        "team1_id": F.col("team1_id"),
        "team2_id": F.col("team2_id"),
        "team1_series_score": F.col("team1_series_score"),
        "team2_series_score": F.col("team2_series_score"),
        "series_winner_team_id": F.when(side == 1, F.col("team1_id")).when(side == 2, F.col("team2_id")),
        "best_of": F.col("best_of"),
        "is_forfeit": E.is_forfeit("walkover"),
        "tier": F.col("tier"),
    }
    return m.select(
        "src_seq",
        match_id.alias("match2id"),
        "game_id",
        "game_order",
        "fetched_at",
        "reject_reason",
        *[F.when(ok, c).alias(k) for k, c in accepted.items()],
        *carried,
    )


def normalize_matches(
    raw_matches: DataFrame,
    games: DataFrame,
    teams: DataFrame,
    tournaments: DataFrame,
    as_of: _dt.datetime = settings.AS_OF_INSTANT,
) -> DataFrame:
    """Validate and resolve each finished match: its series row or the first reject reason.

    Checks, in order: missing_id, bad_date, unknown_tournament, bad_opponents (not a
    list of two or more), unknown_team (a named opponent is not a team of the game),
    bad_opponents (first two not objects or nameless), bad_best_of.  Columns of rejected
    rows are NULL except the keys.  The winner is never inferred from the scores.
    """
    return validate_matches(prepare_matches(raw_matches, games, as_of), teams, tournaments)
