import json
import uuid

from matchday.plans import runs
from matchday.sources.store import VersionedTable

from .cases import STANDINGS_DOCS, at
from .conftest import body

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def derby_url():
    return f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"


def test_json_lines_keep_nulls_and_order(spark, landing, tmp_path):
    landing.write("standings", [(1, 1, 2030, at(1), body(*STANDINGS_DOCS))])
    lines = [json.loads(r.line) for r in runs.json_export(spark, landing.root, str(tmp_path)).collect()]
    assert [line["team_name"] for line in lines] == ["Alder", "Birch", "Cedar", "Elm"]
    assert list(lines[-1]) == ["group_name", "rank", "team_name", "played", "wins", "draws", "losses",
                               "points", "goals_difference"]
    assert lines[-1]["rank"] is None and lines[-1]["played"] is None
    written = spark.read.text(f"{tmp_path}/group_standings").count()
    assert written == 4


def test_versioned_table_reads_latest_committed(spark, tmp_path):
    table = VersionedTable(str(tmp_path / "t"), "a int")
    assert table.read(spark).count() == 0
    assert table.commit(spark.createDataFrame([(1,)], "a int")) == 1
    assert table.commit(spark.createDataFrame([(2,), (3,)], "a int")) == 2
    assert sorted(r.a for r in table.read(spark).collect()) == [2, 3]
    assert [r.a for r in table.read(spark, before=2).collect()] == [1]
