"""Documents of the app pages, from rows made up for the test."""

from __future__ import annotations

import datetime as dt
import re

from storelens.plans import app_pages
from storelens.plans.app_pages import app_page_documents, write_documents
from storelens.plans.changes import merge_state
from tests.test_change_feed import EVENT_SCHEMA, HAND_EVENTS, HAND_START, START_SCHEMA, T, ev


def test_documents_hold_everything_about_an_app_once(spark, tmp_path):
    late = T(8) + dt.timedelta(microseconds=7)
    events = spark.createDataFrame([*HAND_EVENTS, ev(20, "a", "U", late, genre=" TOOLS")], EVENT_SCHEMA)
    start = spark.createDataFrame([*HAND_START, ("quiet", "Q \"x\"\n", None, None, None, None, None, None)], START_SCHEMA)
    latest = spark.createDataFrame(
        [("a", "About a\nand é", " 7 "), ("b", None, "8"), ("c", "", "007"), ("quiet", "Calm", None), ("gone", "x", "7")],
        "appId string, summary string, developerId string",
    )
    accounts = spark.createDataFrame(
        [(7, "Seven", "http://7", None), (7, "Seven", "http://7", None), (8, "Eight", None, "FR"), (8, "Ate", None, "FR")],
        "developer_id long, developer string, website string, country string",
    )
    genres = spark.createDataFrame([(1, "Tools", "Application", None)], "genre_id int, genre string, family string, aliases array<string>")
    documents = app_page_documents(merge_state(start, events), latest, events, accounts, genres)
    path = str(tmp_path / "documents")
    write_documents(documents, path)
    got = write_documents(documents, path).collect()
    apps = {r.appId: r for r in got}
    assert sorted(r.appId for r in got) == ["a", "b", "c", "e", "quiet"]
    assert (apps["a"].title, apps["a"].genre, apps["a"].family, apps["a"].summary) == ("A2", "Tools", "Application", "About a\nand é")
    assert tuple(apps["a"].publisher) == (7, "Seven", "http://7", None)
    assert [tuple(c) for c in apps["a"].changes] == [(1, "U", T(1)), (2, "D", T(2)), (3, "I", T(3)), (20, "U", late)]
    assert [c.change_id for c in apps["c"].changes] == [11, 6, 7]
    assert tuple(apps["b"].publisher) == (8, "Ate", None, "FR") and apps["b"].genre is None
    assert apps["c"].publisher is None and apps["c"].summary == ""
    assert apps["e"].publisher is None and apps["e"].summary is None
    assert apps["quiet"].title == "Q \"x\"\n" and apps["quiet"].changes == [] and apps["quiet"].publisher is None


def test_summaries_are_not_dealt_out_by_account(spark, monkeypatch, capsys):
    monkeypatch.setattr(app_pages, "broadcast_if_small", lambda lookup: lookup)
    latest = spark.createDataFrame([("a", "About a", "7")], "appId string, summary string, developerId string")
    accounts = spark.createDataFrame([(7, "Seven", None, None)], "developer_id long, developer string, website string, country string")
    genres = spark.createDataFrame([(1, "Tools", "Application", None)], "genre_id int, genre string, family string, aliases array<string>")
    start, events = spark.createDataFrame(HAND_START, START_SCHEMA), spark.createDataFrame(HAND_EVENTS, EVENT_SCHEMA)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        app_page_documents(merge_state(start, events), latest, events, accounts, genres).explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    dealt = re.findall(r"Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning\(account", capsys.readouterr().out)
    assert dealt and not any("summary" in columns for columns in dealt)
