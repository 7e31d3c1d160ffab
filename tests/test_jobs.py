"""End-to-end tests that run jobs through the CLI."""

import pytest

from clickodds.cli import main
from clickodds.model.boosting import ConversionModel
from clickodds.plans.deliveries import score_delivery
from clickodds.queries import streams_sql
from clickodds.queries.feature_table_sql import FEATURE_TABLE
from clickodds.queries.inputs_sql import LOG
from clickodds.queries.lookback_sql import NEXT_DAY_TOTALS
from clickodds.queries.modelling_sql import FALLBACK_SCORES
from clickodds.sources.stored import read_table
from tests.helpers import (
    SECONDS_PER_HOUR,
    assert_matches_sql,
    assert_same_rows,
    make_click,
    reference_log_loss,
    run_sql,
    read_score_lines,
    write_parquet,
    write_text,
)


def run_cli(*args):
    main([str(arg) for arg in args])


@pytest.fixture
def logs(messy_tables):
    return [
        f"{messy_tables}/ad_{name}.parquet" for name in ("train", "test_a", "test_b")
    ]


def test_publish_best_applies_all_options_and_publishes_best_scores(
    spark, tmp_path, logs, messy_tables
):
    full_setup = "history_stats+extra_day+class_balanced"
    options = "--rounds 2 --depth 2 --learning-rate 0.3 --min-leaf-rows 3 --holdout-hour 9".split()
    run_cli("prepare", *logs, tmp_path / "in")
    options += ["--setups", full_setup, "base"]
    run_cli("publish-best", tmp_path / "in", logs[2], tmp_path, *options)

    log_pdf = run_sql(
        f"FROM {LOG} WHERE is_trade IS NOT NULL", messy_tables
    ).to_pandas()
    split_filters = ("day == 7 and hour < 9", "day == 7 and hour >= 9", "day == 4")
    n_train, n_holdout, n_extra = (
        len(log_pdf.query(condition)) for condition in split_filters
    )
    positive_weight = 1 / log_pdf.query("day in (4, 7)").is_trade.mean() - 1
    comparison_df = read_table(spark, f"{tmp_path}/comparison")
    assert_same_rows(
        comparison_df.drop("settings", "validation_loss", "best_round", "is_best"),
        [
            ("base", 77, n_train, n_holdout, n_train + n_holdout, 1.0),
            (
                full_setup,
                118,
                n_train + n_extra,
                n_holdout,
                n_train + n_extra + n_holdout,
                positive_weight,
            ),
        ],
    )
    best, other = comparison_df.orderBy("validation_loss").collect()
    published_lines, best_lines, other_lines = (
        sorted(read_score_lines(spark, tmp_path / subdir / "scores"))
        for subdir in ("", f"setups/{best.setup}", f"setups/{other.setup}")
    )
    assert (
        best.is_best
        and not other.is_best
        and published_lines == best_lines != other_lines
    )
    assert (
        len(best_lines)
        == len(other_lines)
        == len(run_sql(FALLBACK_SCORES, messy_tables))
    )
    gbt_model = ConversionModel.load(spark, f"{tmp_path}/setups/base/model").trees
    assert (
        gbt_model.treeWeights,
        gbt_model.trees[0].depth,
        best.settings["depth"],
    ) == ([1, 0.3], 2, "2")


def test_grade_evaluates_plain_text_score_file(spark, tmp_path):
    lines = ["1 0.8", "1 0.8", "1 ", "2 0.2", "3 0.8", "4 0.1", "4 0.2", "5 ", "99 0.5"]
    write_text(tmp_path / "scores.txt", ["instance_id predicted_score", *lines])
    outcomes = [
        make_click(1, is_trade=1),
        make_click(2),
        make_click(3),
        make_click(2, is_trade=None),
        make_click(2, day=6),
    ]
    write_parquet(
        tmp_path / "log",
        [*outcomes, *(make_click(n, second=SECONDS_PER_HOUR) for n in (4, 5, 6))],
    )
    run_cli("grade", tmp_path / "scores.txt", tmp_path / "log", tmp_path / "report")

    metrics = (1, 0.6, reference_log_loss([(1, 0.8), (0, 0.2), (0, 0.8)]), 0.75)
    assert_same_rows(
        read_table(spark, f"{tmp_path}/report"),
        [
            ("all", 3, 2, 1, *metrics),
            ("0", 3, 0, 0, *metrics),
            ("1", 0, 2, 1, 0, *[None] * 3),
        ],
    )


def test_pipeline_stages_run_individually(spark, tmp_path, logs, messy_tables):
    run_cli("prepare", *logs, tmp_path / "snapshot")
    run_cli("build-features", tmp_path / "snapshot", tmp_path / "features")
    assert_matches_sql(
        read_table(spark, f"{tmp_path}/features"), FEATURE_TABLE, messy_tables
    )


@pytest.mark.parametrize(
    ("command", "table", "sql"),
    [
        ("stream-counts", "ad_train", streams_sql.DAILY_COUNTS),
        ("stream-sequences", "ad_train", streams_sql.BACKWARD_LOOKING_FEATURES),
        ("stream-late-rows", "ad_late_rows", streams_sql.LATEST_VERSIONS),
    ],
    ids=["counts", "sequences", "late-rows"],
)
def test_stream_processes_available_data_and_terminates(
    spark, tmp_path, messy_tables, command, table, sql
):
    run_cli(command, f"{messy_tables}/{table}.*", tmp_path)
    expected = run_sql(sql, messy_tables)
    assert_same_rows(
        read_table(spark, str(tmp_path)).select(expected.column_names), expected
    )


def test_daily_totals_update_matches_sql(spark, tmp_path, logs, messy_tables):
    run_cli("start-log", *logs, tmp_path / "log")
    for day in (7, 8):
        run_cli(
            "update-totals", tmp_path / "log", tmp_path / "totals", "--target-day", day
        )
    totals_df = read_table(spark, f"{tmp_path}/totals")
    assert_matches_sql(totals_df, NEXT_DAY_TOTALS, messy_tables)
