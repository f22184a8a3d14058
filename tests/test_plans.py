"""Physical plans: no Python in the hot path, top-k without a full sort, one parse per body."""

import contextlib
import io

import pytest

from matchday.plans import batch

from .cases import FIXTURE_DOCS, at
from .conftest import body

QUERIES = ["match_results", "top_scorers", "team_stats", "group_standings", "fixture_state_changes",
           "load_counts", "scorer_board", "check_unique"]


def plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture
def land(landing):
    return landing.write("fixtures", [(1, 1, 2030, at(1), body(*FIXTURE_DOCS))])


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_evaluation(spark, land, name):
    text = plan(getattr(batch, name)(spark, land.root))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_top_k_is_planned_as_take_ordered(spark, land):
    text = plan(batch.scorer_top_k(spark, land.root))
    assert "TakeOrderedAndProject" in text


def test_each_body_is_parsed_once(spark, land):
    text = plan(batch.match_results(spark, land.root))
    assert text.count("_corrupt_record), body") == 1
    # the status filter runs on the flattened column, not on a second parse of the document
    assert text.count("from_json(StructField(fixture,StructType(StructField(id,StringType") == 1
    # envelope, fixture id, flattened document
    assert text.count("from_json(") == 3
