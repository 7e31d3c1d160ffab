import pytest

from clickodds.operators.joins import MAX_BROADCAST_ROWS_SETTING
from clickodds.operators.skew import MIN_HEAVY_ROWS_SETTING
from clickodds.schema import CLICK_SCHEMA, UNLABELLED_SCHEMA
from clickodds.session import local_session
from tests.helpers import (
    add_delivery_metadata,
    to_text_lines,
    get_data_dir,
    generate_messy_clicks,
    session_settings,
    write_tables,
)


@pytest.fixture(scope="session")
def spark():
    # Use neither UTC nor the log's time zone, to expose any dependence on the session time zone.
    session = local_session(settings={"spark.sql.session.timeZone": "America/St_Johns"})
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def split_hot_keys(spark):
    """Lower the skew threshold so that even a small log has hot keys."""
    with session_settings(spark, {MIN_HEAVY_ROWS_SETTING: 2}):
        yield


@pytest.fixture
def no_broadcasts(spark):
    """Force the code paths used for tables that exceed the broadcast limit."""
    with session_settings(spark, {MAX_BROADCAST_ROWS_SETTING: 0}):
        yield


@pytest.fixture(scope="session")
def messy_tables(tmp_path_factory) -> str:
    """Input tables with nulls, ties, duplicates and ids that overlap across tables."""
    train_lines = to_text_lines(generate_messy_clicks(60, seed=5), CLICK_SCHEMA.names)
    # Insert synthetic, deliberately malformed lines.
    train_lines[7:7] = [
        "",
        " \t\r",
        "1 2 3",
        train_lines[0],
        train_lines[1].replace("4001", "4e1"),
    ]
    files = {
        ("train", "a b+c%20[1].txt"): [
            line.replace(" ", " \t") + "\r" for line in train_lines
        ],
        ("test_a", "_only_header"): to_text_lines([], UNLABELLED_SCHEMA.names),
        ("test_b", "007"): to_text_lines(
            generate_messy_clicks(30, seed=6), sorted(UNLABELLED_SCHEMA.names)
        ),
    }
    return write_tables(
        tmp_path_factory.mktemp("messy"),
        train=generate_messy_clicks(400, seed=1),
        test_a=generate_messy_clicks(40, seed=2),
        test_b=generate_messy_clicks(80, seed=3),
        late_rows=add_delivery_metadata(generate_messy_clicks(500, seed=4)[::6]),
        files=files,
    )


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
