"""List-line parsing rules, canonical text round trips, nested lists and instance files."""

import os

from pyspark.sql import functions as F

from tiematch.operators.prefs import from_lists, to_lists
from tiematch.plans import nested
from tiematch.sources import instances as I
from tiematch.sources.list_files import quarantine_pref_lines, read_pref_lines

from helpers import lines_df
from reference import canon


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_parse_ties_repeats_and_rejections(spark):
    # Made-up malformed lines, one per rejection rule.
    raw = spark.createDataFrame(
        [
            (1, "men", 1, "7: 4 9 -2 5"),
            (1, "men", 2, " 8 :\t3  +3 -3 6\r"),
            (1, "men", 3, "9:"),
            (1, "men", 4, "10 11"),
            (1, "men", 5, "0: 1"),
            (1, "men", 6, "12: 1 x"),
            (1, "men", 7, "13: -1 2"),
            (1, "men", 8, "14: 1"),
            (1, "men", 9, "014: 2"),
            (1, "men", 10, "   "),
            (1, "men", 11, "15: 99999999999999999999"),
        ],
        "market_id bigint, side string, line_no bigint, line string",
    )
    e = read_pref_lines(raw)
    assert rows(e.where("owner_id = 7"), "candidate_id", "rank", "pos") == [(2, 2, 3), (4, 1, 1), (5, 3, 4), (9, 2, 2)]
    assert rows(e.where("owner_id = 8"), "candidate_id", "rank", "pos") == [(3, 1, 1), (6, 3, 2)]
    assert rows(e.where("owner_id = 9"), "candidate_id", "rank", "pos") == [(None, None, None)]
    q = {r.line_no: r.reason for r in quarantine_pref_lines(raw).collect()}
    assert q == {4: "colon", 5: "owner", 6: "token", 7: "leading_tie", 8: "repeated_owner", 9: "repeated_owner", 11: "token"}


def test_nested_lists_round_trip_and_conflicts(spark, data_root):
    d = os.path.join(data_root, "odd")
    e = nested.lists_to_prefs(spark, d)
    back = from_lists(to_lists(e, ["market_id", "side"]), ["market_id", "side"])
    cols = ["market_id", "side", "owner_id", "candidate_id", "rank", "pos"]
    assert canon(back.select(*cols).collect()) == canon(e.select(*cols).collect())
    conflicted = nested.conflicting_lists(spark, d).select("market_id", "side", "owner_id")
    assert e.join(conflicted, ["market_id", "side", "owner_id"], "left_semi").count() == 0


def test_nested_normalisation(spark):
    lists = spark.createDataFrame(
        [(1, "proposer", 1, [(5, 10), (2, 11), (None, 12), (2, 10), (9, 13)]), (1, "proposer", 2, [])],
        "market_id bigint, side string, owner_id bigint, prefs array<struct<rank:bigint,candidate_id:bigint>>",
    )
    e = from_lists(lists, ["market_id", "side"])
    assert rows(e.where("owner_id = 1"), "pos", "candidate_id", "rank") == [(1, 11, 1), (2, 10, 1), (3, 13, 2)]
    assert rows(e.where("owner_id = 2"), "candidate_id") == [(None,)]


def test_instance_files(spark):
    # Made-up instance files: a good one with CRLF endings, a short one, one with a bad token.
    files = spark.createDataFrame(
        [
            ("good", "2 25 50\r\n\r\n1 2 \r\n1\r\n1 -2\r\n1\r\n"),
            ("short", "2\n1 2\n1\n1\n"),
            ("bad", "1\n1 x\n1\n"),
        ],
        "path string, content string",
    )
    h = {r.instance_id: (r.n, r.pi_pct, r.pt_pct, r.body_lines, r.valid, r.reason) for r in I.instance_headers(files).collect()}
    assert h == {"good": (2, 25, 50, 4, True, None), "short": (2, None, None, 3, False, "line_count"),
                 "bad": (1, None, None, 2, False, "bad_line")}
    e = I.read_instances(files)
    assert rows(e.where("side = 'acceptor' and owner_id = 1"), "candidate_id", "rank", "pos") == [(1, 1, 1), (2, 1, 2)]
    conv = {(r.instance_id, r.file, r.line_no): r.line for r in I.convert_instances(files).collect()}
    assert conv[("good", "men.list", 1)] == "1: 1 2" and conv[("good", "women.list", 2)] == "2: 1"
    assert conv[("bad", "config.txt", 1)] == "1" and not any(k[0] == "short" for k in conv)


def test_folder_of_instance_files(spark, scratch):
    texts = {"a.txt": "1 0 0\n1\n1\n", "b.txt": "2\r\n1 -2\r\n2\r\n1\r\n2 1\r\n", "c.txt": "3\n1\n"}
    for name, text in texts.items():
        with open(f"{scratch}/{name}", "w", newline="") as f:
            f.write(text)
    files = I.read_instance_files(spark, scratch)
    assert {os.path.basename(r.path): r.content for r in files.collect()} == texts
    table = spark.createDataFrame([(r.path, r.content) for r in files.collect()], "path string, content string")
    assert canon(I.read_instances(files).collect()) == canon(I.read_instances(table).collect()) != []
    assert canon(I.convert_instances(files).collect()) == canon(I.convert_instances(table).collect()) != []


def test_files_of_one_table_part_are_judged_by_several_tasks(spark):
    files = spark.createDataFrame([(f"f{i}", "1\n1\n1\n") for i in range(40)], "path string, content string").coalesce(1)
    judged = I.judge_instances(files).select("valid", F.spark_partition_id().alias("task")).collect()
    assert len(judged) == 40 and all(r.valid for r in judged)
    assert len({r.task for r in judged}) > 1


def test_list_lines_are_shuffled_once(spark):
    entries = read_pref_lines(lines_df(spark, {1: ("1: 1 2; 2: 2", "1: 1; 2: 1 2")}))
    plan = entries._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
