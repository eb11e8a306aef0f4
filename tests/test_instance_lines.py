"""Instance files read in many splits give what whole files give."""

import random

import pytest

from tiematch.sources import instance_lines as L
from tiematch.sources import instances as I

from reference import canon

VERDICT = ["instance_id", "header", "n", "pi_pct", "pt_pct", "body_lines", "format_ok", "valid", "reason"]


@pytest.fixture()
def small_splits(spark):
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    before = {n: spark.conf.get(n) for n in names}
    for n in names:
        spark.conf.set(n, "900")
    yield
    for n, value in before.items():
        spark.conf.set(n, value)


def test_splits_equal_whole_files(spark, scratch, small_splits):
    """Made-up instances: a large market with empty lines and mixed line ends, small and broken ones."""
    rng = random.Random(2)
    n = 300
    some = lambda: " ".join(str(x) for x in rng.sample(range(1, n + 1), rng.randint(1, 9)))
    body = [some() + rng.choice(["\n", "\r\n", " \n\n", "\n\r\n"]) for _ in range(2 * n)]
    texts = {
        "large": f"\n{n} 10 20\n" + "".join(body),
        "bad-late": f"{n}\n" + "".join(body[:-1]) + "1 x",
        "small": "1\n1\n1",
        "short": f"{n}\n" + "".join(body[:-1]),
        "no-header": "x\n1\n1\n",
        "empty": "",
        "blank": " \n\r\n",
    }
    for name, text in texts.items():
        with open(f"{scratch}/{name}", "w", newline="") as f:
            f.write(text)
    assert spark.read.text(scratch).rdd.getNumPartitions() > 10
    lines = L.number_lines(spark, scratch)
    judged = L.judge_lines(spark, scratch, lines)
    files = I.read_instance_files(spark, scratch)
    want = canon(I.judge_instances(files).select(*VERDICT).collect())
    # Spark lists no files of zero bytes.
    assert canon(judged.select(*VERDICT).collect()) == want and len(want) == len(texts) - 1
    entries = L.read_entries(lines, judged)
    assert canon(entries.collect()) == canon(I.read_instances(files).select(*entries.columns).collect()) != []
