"""Delivery counts: the same rows however the stream is split, against counts made delivery by delivery."""

import datetime as dt
import os

import pytest
from helpers import bill_json, bill_path, bill_xml, docs, vote_json, vote_path

from legislake.plans.ingest import BillIngest
from legislake.sources.docs import read_table
from legislake.streaming.progress import DELIVERIES, DeliveryProgress, count_deliveries

DAY = [dt.date(2025, 1, d) for d in (1, 2, 3, 4)]


def deliver(spark, folder, name, rows):
    spark.createDataFrame(rows, DELIVERIES).coalesce(1).write.parquet(os.path.join(folder, name))


def counted(spark, progress):
    return sorted(tuple(r)[1:] for r in progress.report(spark).collect())


def test_counts_do_not_depend_on_the_split(spark, scratch):
    bills = docs(spark, [
        (1, bill_path(118, "hr", 5), bill_xml(number="5", title="A")),
        (2, bill_path(118, "hr", 5), bill_xml(number="5", title="B")),
        (3, bill_path(118, "hr", 5, "data.json"), bill_json(number="5", congress="118", status="ENACTED:SIGNED")),
        (4, bill_path(118, "hr", 6), "<billStatus>"),  # made-up broken file
        (5, bill_path(118, "hr", 7, "data.json"), bill_json(number="7", congress="118")),
        (6, "congress/data/118/readme.txt", "not a bill"),
    ])
    log = [
        [(1, DAY[0]), (1, DAY[0]), (4, DAY[0]), (99, DAY[0])],  # a copy twice, a broken file, an unknown version
        [(2, DAY[1]), (5, DAY[1]), (6, DAY[1])],
        [(1, DAY[2]), (2, DAY[2])],  # late and repeated only
        [(3, DAY[3])],  # only the status file beside the bill
    ]
    want = [(DAY[0], 3, 2, 1), (DAY[1], 3, 3, 2), (DAY[2], 2, 0, 0), (DAY[3], 1, 1, 1)]
    whole, parts = os.path.join(scratch, "whole"), os.path.join(scratch, "parts")
    deliver(spark, whole, "all", sum(log, []))
    at_once = DeliveryProgress(bills, os.path.join(scratch, "state-1"))
    count_deliveries(spark, f"{whole}/*", at_once, os.path.join(scratch, "checkpoint-1"))
    assert counted(spark, at_once) == want

    # Two days share a file, one day spans two, and the stream stops in between.
    deliver(spark, parts, "a", log[0][:1])
    deliver(spark, parts, "b", log[0][1:] + log[1])
    split = DeliveryProgress(bills, os.path.join(scratch, "state-2"))
    count_deliveries(spark, f"{parts}/*", split, os.path.join(scratch, "checkpoint-2"), 1)
    deliver(spark, parts, "c", log[2] + log[3])
    count_deliveries(spark, f"{parts}/*", DeliveryProgress(bills, split.state_root), os.path.join(scratch, "checkpoint-2"), 1)
    assert counted(spark, split) == want
    split.process(spark.createDataFrame(log[2] + log[3], DELIVERIES), 2)  # a batch repeated after a stop
    assert counted(spark, split) == want


def test_vote_deliveries(spark, scratch):
    path = vote_path(118, 2023, "h1")
    votes = docs(spark, [(1, path, vote_json()), (2, path, "{"), (3, path, vote_json(result="Failed"))])
    progress = DeliveryProgress(votes, scratch, "votes")
    progress.process(spark.createDataFrame([(1, DAY[0]), (2, DAY[1])], DELIVERIES), 0)
    progress.process(spark.createDataFrame([(3, DAY[2]), (3, DAY[2])], DELIVERIES), 1)
    assert counted(spark, progress) == [(DAY[0], 1, 1, 1), (DAY[1], 1, 1, 0), (DAY[2], 2, 1, 1)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_counts_equal_full_loads_after_every_delivery(spark, data_root, scratch, folder):
    source = os.path.join(data_root, folder)
    files = read_table(spark, source, "bill_docs").dropDuplicates(["seq"]).persist()
    progress = DeliveryProgress(files, scratch)
    deliveries = read_table(spark, source, "bill_deliveries")
    progress.process(deliveries, 0)
    paths = {r.seq: r.path for r in files.select("seq", "path").collect()}
    log = [(r.delivered_on, r.seq) for r in deliveries.collect() if r.seq in paths]
    newest, want = {}, []
    for day in sorted({d for d, _ in log})[:3]:
        before = dict(newest)
        for _, seq in (row for row in log if row[0] == day):
            newest[paths[seq]] = max(newest.get(paths[seq], seq), seq)
        moved = {p for p in newest if newest[p] != before.get(p)}
        loaded = BillIngest(files.where(files.seq.isin(list(newest.values())))).outcomes.where("accepted").collect()
        beside = lambda p: p.rsplit("/", 1)[0] + "/data.json"
        applied = sum(r.path in moved or beside(r.path) in moved for r in loaded)
        want.append((day, sum(d == day for d, _ in log), len(moved), applied))
    assert counted(spark, progress)[:3] == want
