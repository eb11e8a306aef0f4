"""The corpus pipeline on the smallest test corpus and on small odd tables."""

import os
import random

import corpus_pipeline


def test_stages_keep_the_columns_of_documents(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    docs = source = spark.read.parquet(f"{d}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.save(stage(spark, docs, d), "stage")
        assert docs.dtypes == source.dtypes and docs.count() > 0
        assert docs.select("doc_id", "text").exceptAll(source.select("doc_id", "text").crossJoin(spark.range(3)).drop("id")).count() == 0
    index = corpus_pipeline.STAGES[-1][1](spark, docs, d)
    assert index.count() == docs.count()


def odd_documents(spark, n):
    """Documents with NULLs, repeated rows and further columns named like those the stages compute."""
    rng = random.Random(n)
    text = lambda: " ".join(f"w{rng.randrange(10**5)}" for _ in range(80))
    rows = [(i, text(), "ab"[i % 2] if i % 5 else None, i) for i in range(n)]
    rows += rows[:3] + [(n + 1, None, None, None), (n + 2, "", "a", 1)]
    rows.append((n + 3, rows[0][1].upper(), "b", 5))  # a copy of the first but for its case
    names = ["n_words", "kept", "host_ok", "document", "size", "taken", "target", "fp", "component_id", "col", "item_id", "row"]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, x bigint")
    return docs.select("*", *[docs.x.alias(c) for c in names])


def test_odd_rows_and_clashing_columns(spark, scratch):
    docs = first = odd_documents(spark, 40)
    leak = first.where("doc_id = 7").select(docs.doc_id.alias("item_id"), "text")
    leak.write.parquet(f"{scratch}/benchmark.parquet")
    seen = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.save(stage(spark, docs, scratch), "stage")
        assert docs.columns == first.columns and docs.where("NOT x <=> taken").count() == 0
        seen.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
    rules, copies, leaks, mixed = seen
    assert rules == sorted([*range(40), 0, 1, 2, 43])
    assert copies == [*range(40)]
    assert leaks == [i for i in range(40) if i != 7]
    assert set(mixed) <= set(leaks) and max(map(mixed.count, mixed)) <= 3
    assert corpus_pipeline.STAGES[-1][1](spark, docs, scratch).count() == len(mixed)


def test_no_documents(spark, scratch):
    docs = odd_documents(spark, 4).limit(0)
    spark.createDataFrame([(1, "a b c")], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, scratch).count() == 0
