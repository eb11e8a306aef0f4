"""Streaming jobs fed in several chunks with restarts end equal to the batch jobs."""

import os

import pytest

from tiematch.plans import claims, list_files, scored
from tiematch.sources import instances as I
from tiematch.streaming import jobs as J

from reference import canon


def land_in_chunks(spark, df, folder, table, chunks):
    """Write ``df`` in ``chunks`` shuffled parts as separate files of one landing folder."""
    parts = df.randomSplit([1.0] * chunks, seed=5)
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{folder}/staging-{i}")
        src = [f for f in os.listdir(f"{folder}/staging-{i}") if f.endswith(".parquet")][0]
        os.rename(f"{folder}/staging-{i}/{src}", f"{folder}/{table}-{i:03d}.parquet")
        yield i


def run_in_chunks(spark, scratch, data_dir, table, make_job, read):
    src = spark.read.parquet(f"{data_dir}/{table}.parquet")
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    root = f"{scratch}/job"
    for _ in land_in_chunks(spark, src, landing, table, 3):
        job = make_job(root)  # a new job object per run: only the folder carries state
        job.run(J.table_stream(spark, landing, table, schema=src.schema, max_files=1))
    return read(make_job(root))


def test_stream_pref_lines_equals_batch(spark, data_root, scratch):
    d = os.path.join(data_root, "odd")
    got = run_in_chunks(spark, scratch, d, "list_lines", J.pref_lines_job,
                        lambda j: j.read(spark, "entries").select(*J.ENTRY_COLS))
    assert canon(got.collect()) == canon(list_files.read_pref_lines(spark, d).collect())
    q = J.pref_lines_job(f"{scratch}/job").read(spark, "quarantine").select("market_id", "side", "line_no", "line", "reason")
    assert canon(q.collect()) == canon(list_files.quarantine_pref_lines(spark, d).collect())


def test_stream_scores_equals_batch(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.001")
    got = run_in_chunks(spark, scratch, d, "pref_scores", J.scores_job,
                        lambda j: j.read(spark, "ranked").select(*J.RANKED_COLS))
    assert canon(got.collect()) == canon(scored.rank_scores(spark, d).collect())


def test_stream_claims_equals_batch(spark, data_root, scratch):
    d = os.path.join(data_root, "odd")
    entries = list_files.parsed(spark, d).cache()
    got = run_in_chunks(spark, scratch, d, "claimed_pairs", lambda r: J.claims_job(r, entries),
                        lambda j: j.read(spark, "verdicts").select(*J.VERDICT_COLS))
    assert canon(got.collect()) == canon(claims.audit_claimed_matchings(spark, d).collect())


def test_stream_instances_each_file_once(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.1")
    got = J.stream_instance_files(spark, d, root=f"{scratch}/inst")
    again = J.stream_instance_files(spark, d, root=f"{scratch}/inst")  # restart: nothing new to do
    want = canon(I.read_instances(spark.read.parquet(f"{d}/instance_files.parquet")).collect())
    assert canon(got.collect()) == want
    assert canon(again.collect()) == want


def test_stream_reads_tables_of_many_part_files(spark, data_root, scratch):
    src = spark.read.parquet(os.path.join(data_root, "sf0.001", "instance_files.parquet"))
    src.repartition(3).write.parquet(f"{scratch}/instance_files.parquet")
    got = J.stream_instance_files(spark, scratch)
    assert canon(got.collect()) == canon(I.read_instances(src).collect()) != []


def test_saved_lists_are_not_broadcast(spark, tmp_path):
    spark.range(10).write.parquet(f"{tmp_path}/lists")
    joined = spark.range(10).join(J.parsed_lists(spark, f"{tmp_path}/lists"), "id", "left_anti")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_score_folders_do_not_grow_with_markets(spark, scratch):
    rows = spark.range(300).selectExpr(
        "id AS market_id", "'proposer' AS side", "1L AS owner_id", "2L AS candidate_id", "0.5D AS score", "timestamp'2026-01-01' AS recorded_at"
    )
    job = J.scores_job(scratch, buckets=8)
    job.apply_batch(rows, 0)
    assert job.read(spark, "ranked").count() == 300
    assert len([f for f in os.listdir(job.out_path("ranked")) if "=" in f]) == 8
