"""Stalled chats, late revenue, self time of trace steps and guide documents."""

import datetime as dt
import os

import pytest

from lakeinsight.operators import backlog, tracing
from lakeinsight.plans import retrieval_jobs
from lakeinsight.sources.tables import read_table

T0 = dt.datetime(2025, 3, 1, 10, 0, 0)


def test_backlog_of_made_up_chats(spark):
    def row(message, conv, turn, question, seconds):
        return message, conv, turn, question, T0, T0 + dt.timedelta(seconds=seconds)

    rows = [row(1, 1, 0, "a", 0), row(2, 1, 2, "b", 1), row(3, 1, 3, " \u00a0", 2), row(2, 1, 2, "b", 1),  # turn 1 is missing
            row(4, 2, 0, " ", 3), row(5, 2, 1, "c", 4),  # complete, although blank at first
            row(6, 3, 2, "e", 5), row(7, 3, 1, "d", 8.5), row(8, 3, -1, "x", 10),  # no first turn
            row(9, 4, 1, "", 6)]  # only a blank question waits
    inbox = spark.createDataFrame(rows, "message_id long, conv_id long, turn int, question string, asked_at timestamp_ntz, received_at timestamp_ntz")
    found = {r.conv_id: r for r in backlog.chat_backlog(inbox).collect()}
    assert set(found) == {1, 3}
    assert (found[1].missing_turn, [tuple(w) for w in found[1].waiting]) == (1, [(2, 2, 9.0)])
    assert (found[3].missing_turn, found[3].oldest_age_seconds) == (0, 5.0)
    assert [tuple(w) for w in found[3].waiting] == [(7, 1, 1.5), (6, 2, 5.0)]


def test_self_time_counts_overlapping_children_once(spark):
    def span(name, parent, start, end):
        return name, "t", parent, "p", name, T0 + dt.timedelta(milliseconds=start), T0 + dt.timedelta(milliseconds=end), float(end - start)

    rows = [span("root", None, 0, 100), span("a", "root", 10, 40), span("b", "root", 30, 50), span("c", "root", 90, 130), span("d", "a", 10, 20)]
    spans = spark.createDataFrame(rows, "span_id string, trace_id string, parent_id string, project string, name string, "
                                        "start_time timestamp_ntz, end_time timestamp_ntz, duration_ms double")
    assert {r.name: r.self_ms for r in tracing.self_time(spans).collect()} == {"root": 50.0, "a": 20.0, "b": 20.0, "c": 40.0, "d": 10.0}


def test_documents_keep_text_and_leave_out_null_metadata(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    guides = {(r.doc_id, r.revision): r for r in read_table(spark, data_dir, "guides").collect()}
    newest = {}
    for doc, revision in guides:
        newest[doc] = max(revision, newest.get(doc, 0))
    found = {r.doc_id: r for r in retrieval_jobs.run_make_documents(spark, data_dir).collect()}
    assert set(found) == set(newest)
    for doc, revision in newest.items():
        row = guides[doc, revision]
        keys = ("source", "title", "author", "created_at", "document_type")
        assert (found[doc].text, found[doc].metadata) == (row.content, {k: row[k] for k in keys if row[k] is not None})
