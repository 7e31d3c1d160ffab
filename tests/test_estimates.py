"""Tests comparing sketch-based estimates with exact counts."""

from bisect import bisect_left, bisect_right

import pytest

from clickodds.operators.sketches import estimate_hot_keys
from clickodds.queries import estimates, estimates_sql
from clickodds.queries.feature_table_sql import MODEL_INPUTS
from tests.helpers import get_data_dir, create_df, run_sql


@pytest.fixture(scope="module", params=["sample", "messy"])
def folder(request, messy_tables):
    return messy_tables if request.param == "messy" else get_data_dir("sf0.1")


def get_exact_results(sql, data_dir, key_length):
    rows = [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]
    return {row[:key_length]: row[key_length:] for row in rows}


def test_id_cardinality_is_within_five_percent(spark, folder):
    expected = get_exact_results(estimates_sql.EXACT_ID_GROWTH, folder, key_length=2)
    actual = {
        row[:2]: row[2:]
        for row in estimates.approx_id_cardinality(spark, folder).collect()
    }
    assert actual.keys() == expected.keys()
    for key, (non_null_count, *distinct_counts) in expected.items():
        assert actual[key][0] == non_null_count
        assert actual[key][1:] == pytest.approx(distinct_counts, rel=0.05, abs=2)
        assert [n == 0 for n in actual[key][1:]] == [n == 0 for n in distinct_counts]


def test_history_nunique_deduplicates_users_across_days(spark, folder):
    expected = get_exact_results(estimates_sql.EXACT_AUDIENCES, folder, key_length=3)
    actual = {
        row[:3]: row[3:]
        for row in estimates.approx_history_nunique(spark, folder).collect()
    }
    assert actual.keys() == expected.keys()
    for key, (click_count, user_count) in expected.items():
        assert actual[key] == (
            click_count,
            pytest.approx(user_count, rel=0.05, abs=2 if user_count else 0),
        )


def test_bin_edges_are_within_rank_error_tolerance(spark, folder):
    labelled = run_sql(estimates_sql.LABELLED_FEATURE_ROWS, folder)
    values = {
        name: sorted(labelled[name].drop_null().to_pylist()) for name in MODEL_INPUTS
    }
    edges = estimates.approx_feature_bins(spark, folder).collect()
    assert sorted(row[:2] for row in edges) == sorted(
        (name, edge_no) for name in values if values[name] for edge_no in range(1, 255)
    )
    for name, edge_no, count, edge in edges:
        lower_rank = bisect_left(values[name], edge)
        upper_rank = bisect_right(values[name], edge)
        tolerance = 0.002 * count + 1
        assert count == len(values[name]) and lower_rank < upper_rank
        assert lower_rank - tolerance <= count * edge_no / 255 <= upper_rank + tolerance


def test_detects_all_hot_keys_and_excludes_rare_keys(spark, folder):
    exact_counts = get_exact_results(
        estimates_sql.EXACT_KEY_FREQUENCIES, folder, key_length=2
    )
    actual = {
        row[:2]: row[2:] for row in estimates.approx_hot_keys(spark, folder).collect()
    }

    def keys_with_min_share(min_share):
        return {
            key
            for key, (total, row_count) in exact_counts.items()
            if row_count >= min_share * total
        }

    assert keys_with_min_share(0.01) <= actual.keys() <= keys_with_min_share(0.005)
    for key, estimate in actual.items():
        total, row_count = exact_counts[key]
        assert estimate == (total, pytest.approx(row_count, abs=0.002 * total))


def test_rejects_min_share_below_sketch_error(spark):
    with pytest.raises(ValueError, match="too small"):
        estimate_hot_keys(create_df(spark, []), min_share=0.0005)


@pytest.mark.parametrize(
    "query",
    [
        estimates.approx_id_cardinality,
        estimates.approx_history_nunique,
        estimates.approx_hot_keys,
    ],
)
def test_empty_tables_return_no_estimates(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []
