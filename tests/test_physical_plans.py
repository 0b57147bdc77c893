"""Tests for physical plan properties that affect scalability: shuffles, sorts, pushdown and skew handling."""

import re
from contextlib import contextmanager

import pytest
from pyspark.sql.functions import col, lit, when, xxhash64

from seesaw.jobs import archive, daily
from seesaw.operators import form, registers, schedule
from seesaw.operators.fetches import filter_to_fetches, latest_fetches, latest_per_key
from seesaw.plans import AS_OF, evaluation, features, labelling, preparation
from seesaw.sources.feeds import read_feed
from seesaw.workspace import materialize


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@contextmanager
def as_if_large(spark):
    """Simulate large inputs by disabling automatic broadcast joins and lowering the skew threshold to 4 KB."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    }
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def test_labels_shuffle_plays_once_and_prune_unused_columns(spark, data_dir, plan_of):
    plan = plan_of(labelling.game_labels(spark, data_dir))
    first_aggregate_subplan = plan[plan.rindex("HashAggregate") :]
    assert (
        first_aggregate_subplan.count("Exchange")
        == first_aggregate_subplan.count("Sort [")
        == 1
    )
    assert "description" not in plan


def test_labels_for_chunked_games_shuffle_plays_once(
    spark, data_dir, plan_of, set_chunk_rows
):
    set_chunk_rows(500)
    plan = plan_of(labelling.game_labels(spark, data_dir))
    exchanges = re.findall(r"Exchange hashpartitioning\((.*?), \d+\).*\n\W+(\w+)", plan)
    (keys,) = [keys for keys, child in exchanges if "Aggregate" not in child]
    assert "_chunk" in keys and "description" not in plan
    assert re.search(r"PushedFilters: \[.*(In|EqualTo)\(game_id", plan)


@pytest.mark.parametrize("pushed_ids", [5000, 0], ids=["by_id", "by_landing_day"])
def test_jobs_on_game_subset_push_filters_down_to_plays_scan(
    spark, data_dir, tmp_path, plan_of, monkeypatch, pushed_ids
):
    original_filter, calls = schedule.narrowed, []

    def spy(feed, games):
        df = original_filter(feed, games)
        if "description" in feed.columns:
            scan = next(
                line
                for line in plan_of(df).splitlines()
                if "FileScan" in line and "description" in line
            )
            calls.append(
                (scan, df.count(), feed.join(games, "game_id", "left_semi").count())
            )
        return df

    monkeypatch.setattr(schedule, "MAX_PUSHED_IDS", pushed_ids)
    monkeypatch.setattr(schedule, "narrowed", spy)
    with as_if_large(spark):
        daily.run_daily_update(
            spark, data_dir, str(tmp_path / "daily"), AS_OF, include_today=True
        )
        archive.archive_first_games(spark, data_dir, str(tmp_path / "trial"), "2022-23")
    assert len(calls) == 2
    for scan, actual_count, expected_count in calls:
        assert actual_count == expected_count > 0
        filter_pattern = (
            r"(In|EqualTo)\(game_id"
            if pushed_ids
            else r"GreaterThanOrEqual\(fetched_at"
        )
        assert re.search(rf"PushedFilters: \[.*{filter_pattern}", scan)


def test_lead_changes_spark_job_count_is_bounded(spark, data_dir, set_chunk_rows):
    set_chunk_rows(500)
    sc = spark.sparkContext
    sc.setJobGroup("lead changes", "")
    labelling.lead_changes(spark, data_dir).collect()
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("lead changes")) <= 18


def test_form_metrics_share_one_shuffle_and_one_sort(spark, data_dir, plan_of):
    plan = plan_of(form.team_form(read_feed(spark, data_dir, "team_games")))
    assert len(re.findall(r"Exchange hashpartitioning\(team_id\S+ season", plan)) == 1
    assert len(re.findall(r"Sort \[team_id", plan)) == 1


def test_duplicates_are_dropped_before_shuffle(spark, data_dir, plan_of):
    plan = plan_of(latest_per_key(read_feed(spark, data_dir, "team_games")))
    assert re.search(r"WindowGroupLimit .* Partial", plan[plan.index("Exchange") :])


@pytest.mark.parametrize(
    "query",
    [
        labelling.lead_changes,
        features.head_to_head,
        features.matchup_features,
        evaluation.best_model,
    ],
)
@pytest.mark.parametrize("chunk_rows", [10**6, 20], ids=["whole", "cut"])
def test_plans_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, data_dir, plan_of, set_chunk_rows, chunk_rows, query
):
    set_chunk_rows(chunk_rows)
    assert not re.search(
        "Python|CartesianProduct|NestedLoop|SinglePartition",
        plan_of(query(spark, data_dir)),
    )


def test_global_row_numbering_is_partitioned_by_chunk(spark, data_dir, plan_of):
    plan = plan_of(preparation.chronological_split(spark, data_dir))
    assert "hashpartitioning(_chunk" in plan and not re.search(
        r"NestedLoop|% 1\b", plan
    )


def test_joins_split_skewed_partitions(spark, plan_of):
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).otherwise(row_id % 500).cast("string")
    # Spark measures skew in compressed bytes, so hash the ids to keep the hot key's rows from compressing too well.
    columns = {
        "seq": xxhash64(row_id),
        "key": key,
        "fetched_at": lit(0),
        "team_id": lit(1),
    }
    df = materialize(
        spark.range(0, 60_000, numPartitions=8).withColumns(columns).drop("id")
    )
    plays = df.withColumnRenamed("key", "game_id")
    games = df.toDF("game_id", "matchup", "fetched_at", "team_id")
    teams = spark.range(500).selectExpr(
        "id AS team_id", "string(id) AS abbr", "'' AS full_name"
    )
    with as_if_large(spark):
        scheduled_plays = schedule.join_scheduled_games(
            plays, materialize(latest_fetches(plays))
        )
        for joined in (
            filter_to_fetches(plays, latest_fetches(plays)),
            scheduled_plays,
            registers.resolve_opponents(games, teams),
        ):
            assert joined.toArrow().num_rows == 60_000
            assert "skew=true" in plan_of(joined)
