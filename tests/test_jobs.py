"""End-to-end jobs with output folders."""

import os

from pyspark.sql import functions as F
from tiematch.operators.solvers import KIRALY, solve
from tiematch.plans import claims, instances
from tiematch.plans.jobs import run_matching
from tiematch.sources.generate import validate_gen_requests


def test_generated_market_end_to_end(spark, scratch):
    out = f"{scratch}/gen"
    r = run_matching(spark, out_dir=out, n=60, pi=0.7, pt=0.3, seed=11, num_partitions=4)
    v = r["verdict"].collect()
    assert len(v) == 1 and v[0].verdict is True and v[0].pairs == r["pairs"].count() > 0
    lines = spark.read.text(f"{out}/pairs").collect()
    assert len(lines) == v[0].pairs and all(x.value.startswith("(") and x.value.endswith(")") for x in lines)


def test_market_folder_end_to_end(spark, scratch):
    folder = f"{scratch}/market"
    os.makedirs(folder)
    # A made-up three-by-three market with one malformed line.
    with open(f"{folder}/men.list", "w") as f:
        f.write("1: 1 2 3\n2: 2 3 1\n3: 3 1 2\noops\n")
    with open(f"{folder}/women.list", "w") as f:
        f.write("1: 2 3 1\n2: 3 1 2\n3: 1 2 3\n")
    r = run_matching(spark, in_dir=folder, out_dir=f"{scratch}/out", algorithm="gale_shapley")
    assert sorted((x.proposer_id, x.acceptor_id) for x in r["pairs"].collect()) == [(1, 1), (2, 2), (3, 3)]
    assert r["quarantine"].where(F.col("reason") == "colon").count() == 1
    assert r["verdict"].first().verdict is True


def test_written_instances_match_like_the_direct_route(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.001")
    pairs = instances.import_and_match_instances(spark, d, f"{scratch}/import")
    sizes = {r.instance_id: r.matching_size for r in instances.match_benchmark_instances(spark, d).collect()}
    found = {r.instance_id: r["count"] for r in pairs.groupBy("instance_id").count().collect()}
    assert sizes and all(found.get(i, 0) == n for i, n in sizes.items())
    folder = next(f for f in os.listdir(f"{scratch}/import/instances") if f.startswith("instance_id"))
    assert run_matching(spark, in_dir=f"{scratch}/import/instances/{folder}")["pairs"].count() in found.values()


def test_folder_of_instance_files(spark, scratch):
    """Made-up instances: two small markets and one with a missing line."""
    os.makedirs(f"{scratch}/files")
    texts = {"a": "2 0 0\n1 2\n1 2\n2 1\n1 2\n", "b": "1\n1\n1\n", "short": "2\n1\n1\n1\n"}
    for name, text in texts.items():
        with open(f"{scratch}/files/{name}", "w") as f:
            f.write(text)
    pairs = instances.import_and_match_instances(spark, "", f"{scratch}/out", f"{scratch}/files").collect()
    found = {(r.instance_id.rsplit("/", 1)[-1], r.proposer_id, r.acceptor_id) for r in pairs}
    assert found == {("a", 1, 2), ("a", 2, 1), ("b", 1, 1)}
    verdict = spark.read.parquet(f"{scratch}/out/matching/verdict")
    assert verdict.where("verdict AND solve_ms > 0 AND rounds > 0").count() == 2
    sizes = instances.match_benchmark_instances(spark, "", files_dir=f"{scratch}/files").collect()
    assert sorted(r.matching_size for r in sizes) == [1, 2]
    assert spark.read.parquet(f"{scratch}/out/instances-rejected").count() == 1


def test_instance_files_are_judged_once(spark, scratch):
    # A made-up instance of one pair.
    spark.createDataFrame([("a", "1\n1\n1")], "path string, content string").write.parquet(f"{scratch}/instance_files.parquet")
    converted = instances.convert_benchmark_instances(spark, scratch, f"{scratch}/out")
    assert converted.count() == 3
    assert not any("instance_files" in f for f in converted.inputFiles())


def test_huge_header_is_a_wrong_line_count(spark, scratch):
    # Made-up instance files: one declares more lines than a BIGINT can count twice over.
    files = [("bad", "9223372036854775807\n1\n1"), ("good", "1\n1\n1")]
    spark.createDataFrame(files, "path string, content string").write.parquet(f"{scratch}/instance_files.parquet")
    got = {r.instance_id: r.reason for r in instances.instance_headers(spark, scratch).collect()}
    assert got == {"bad": "line_count", "good": None}


def test_huge_request_is_accepted(spark):
    row = spark.sql(
        "SELECT 1L request_id, 4000000000L n, 0.5D pi, 0.1D pt, 7L seed, true non_empty, timestamp'2026-01-01' requested_at"
    )
    assert validate_gen_requests(row).first().expected_entries == 8e18


def test_claim_on_two_markets_gets_one_verdict(spark, data_root):
    d = os.path.join(data_root, "odd")
    verdicts = claims.audit_claimed_matchings(spark, d)
    assert verdicts.count() == verdicts.select("claim_id").distinct().count() > 0
