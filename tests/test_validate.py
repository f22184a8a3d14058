from matchday.plans import batch, runs

from .cases import at
from .conftest import body


def test_reasons_and_valid_calls(spark, landing):
    fixture = {"fixture": {"id": 855794, "status": {"short": "NS"}}}
    landing.write("fixtures", [
        (1, 1, 2030, at(1), None),                                   # null_body
        (2, 1, 2030, at(2), '{"response": [{"fixture": {"id": 1}}'),  # cut off: bad_json
        (3, 1, 2030, at(3), "[1, 2]"),                                # not an object: bad_json
        (4, 1, 2030, at(4), '{"paging": {}}'),                        # no_response
        (5, 1, 2030, at(5), '{"response": {"fixture": {"id": 1}}}'),  # no_response
        (6, 1, 2030, at(6), body(fixture, {"fixture": {"id": "7"}})),  # quoted id: missing_id
        (7, 1, 2030, at(7), body(fixture, {"fixture": {}})),           # missing_id
        (8, 1, 2030, at(8), '{"response": null}'),                    # valid, no documents
        (9, 1, 2030, at(9), body(errors={"token": "bad"})),          # valid, empty
        (10, 1, 2030, at(10), body(fixture)),                         # valid
        (10, 1, 2030, at(10), body(fixture)),                         # repeated delivery
        (11, 1, 2030, at(11), ""),                                    # bad_json
    ])
    landing.write("players", [
        (20, 5, 2030, 1, at(1), body({"player": {"id": None}})),      # missing_id
        (21, 5, 2030, 1, at(2), body({"player": {"id": 4}})),
    ])
    got = {(r.feed, r.poll_id): r.reason for r in batch.validate_calls(spark, landing.root).collect()}
    assert got == {
        ("fixtures", 1): "null_body",
        ("fixtures", 2): "bad_json",
        ("fixtures", 3): "bad_json",
        ("fixtures", 4): "no_response",
        ("fixtures", 5): "no_response",
        ("fixtures", 6): "missing_id",
        ("fixtures", 7): "missing_id",
        ("fixtures", 11): "bad_json",
        ("players", 20): "missing_id",
    }
    # the quarantine job writes the same rows and reads them back
    written = {(r.feed, r.poll_id): r.reason for r in runs.validate_calls(spark, landing.root).collect()}
    assert written == got


def test_standings_and_squads_have_no_id_check(spark, landing):
    landing.write("standings", [(1, 1, 2030, at(1), body({"league": {}}))])
    landing.write("squads", [(2, 7, at(1), body({"team": {}}))])
    assert batch.validate_calls(spark, landing.root).count() == 0


def test_response_unwrap_keeps_positions_and_counts_copies_once(spark, landing):
    a = {"fixture": {"id": 1}}
    landing.write("fixtures", [(1, 1, 2030, at(1), body(a, a)), (1, 1, 2030, at(1), body(a, a))])
    landing.write("players", [(2, 5, 2030, 1, at(2), body({"player": {"id": 3}}))])
    rows = batch.response_unwrap(spark, landing.root).orderBy("feed", "seq").collect()
    assert [(r.feed, r.poll_id, r.seq) for r in rows] == [("fixtures", 1, 0), ("fixtures", 1, 1), ("players", 2, 0)]


def test_response_first_and_raw_keyed(spark, landing):
    landing.write("squads", [(1, 7, at(1), body({"team": {"id": 70}}, {"team": {"id": 99}})),
                             (1, 7, at(1), body({"team": {"id": 70}}, {"team": {"id": 99}})),
                             (2, 8, at(2), body())])
    landing.write("fixtures", [(3, 1, 2030, at(3), body({"fixture": {"id": 5}}))])
    firsts = [(r.poll_id, r.team_id) for r in batch.response_first(spark, landing.root).collect()]
    assert firsts == [(1, 7)]
    keyed = sorted((r.feed, r.key, r.poll_id, r.seq) for r in batch.raw_keyed(spark, landing.root).collect())
    assert keyed == [("fixtures", 5, 3, 0), ("squads", 7, 1, 0)]
