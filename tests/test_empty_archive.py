"""Check that every query runs on an empty archive, since a new archive has no rows."""

import re
from functools import partial

import pytest

from newstide.plans.catalog import discover_queries
from tests.support import write_archive


@pytest.fixture(scope="module")
def empty_archive(spark, tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("empty"))


def check(spark, empty_archive, name):
    query = discover_queries()[name]
    result_df = query(spark, empty_archive)
    assert result_df.columns == re.findall(
        r"\w+", query.__doc__.partition("Columns:")[2]
    )
    num_placeholder_rows = 150 if name == "timeline_zoom_window" else 0
    assert len(result_df.collect()) == num_placeholder_rows


@pytest.mark.parametrize("name", discover_queries())
def test_query_returns_documented_columns_and_no_data(
    side_by_side, spark, empty_archive, name
):
    side_by_side(partial(check, spark, empty_archive))
