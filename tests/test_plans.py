"""Plan shape: filters reach the Parquet scan, core jobs stay in the JVM, no cartesian products."""

from arenaloom.operators import resolve
from arenaloom.plans import record_jobs, warehouse_jobs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    df = record_jobs.active_teams(spark, f"{data_dir}/sf0.001")
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,active)]" in plan
    assert "locations" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_core_jobs_have_no_python_or_cartesian_nodes(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for job in (warehouse_jobs.normalize_matches, warehouse_jobs.team_match_counts, warehouse_jobs.load_summary,
                record_jobs.normalize_tournaments, record_jobs.tournament_name_candidates):
        plan = plan_text(job(spark, root))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (job.__name__, bad)


def test_hot_keys_are_not_ranked_or_windowed_in_one_task(spark, data_dir):
    """Ranks per game, 30-day form and extract walks avoid windows that hold a whole game,
    team or extract; their only windows run over per-partition totals."""
    root = f"{data_dir}/sf0.001"
    checks = {
        warehouse_jobs.weighted_team_points: "dense_rank",
        warehouse_jobs.team_form_30d: "RangeFrame",
        record_jobs.assemble_extract: "row_number",
    }
    for job, absent in checks.items():
        plan = plan_text(job(spark, root))
        assert absent not in plan, (job.__name__, absent)


def test_cleaned_labels_are_not_cleaned_again(spark):
    matches = spark.createDataFrame([], "src_seq bigint, game_id string, tournament string, label string, series_day date")
    tournaments = spark.createDataFrame([], "game_id string, tournament_name string, tournament_id bigint, start_date date, end_date date")
    for join in (resolve.tournament_nearest_join, resolve.tournament_interval_join):
        assert "translate(" not in join(matches, tournaments)._jdf.queryExecution().analyzed().toString()
