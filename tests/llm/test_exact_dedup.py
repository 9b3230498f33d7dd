"""Exact duplicates against a dictionary of normalised texts."""

import hashlib
import re
from collections import defaultdict

from clipstat.llm.exact_dedup import drop_exact_copies, exact_copy_groups, mark_exact_copies

SCHEMA = "doc_id long, text string, keep_id string, row string"


def expected(rows):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    return {(i, min(ids), len(ids), hashlib.sha256(t.encode()).hexdigest())
            for t, ids in groups.items() for i in ids}


def test_matches_brute_force_with_a_frequent_text(spark):
    texts = ["same  text\n here", "same text here", "same text  here ", None, "", " ", "long " * 5000]
    rows = [(i, texts[i % 7] if i % 3 else f"own {i}", "x", "y") for i in range(400)]
    rows += [(1000 + i, "hot\ttext" if i % 2 else "hot text", None, None) for i in range(300)]
    out = exact_copy_groups(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in out} == expected(rows)
    assert len(out) == len(rows)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in out)


def test_repeated_rows_and_null_ids_leave_one_row(spark):
    rows = [(1, "a", "k", "r"), (1, "a", "k", "r"), (2, "a", None, None), (None, "b", None, None),
            (None, "b", None, None), (None, "a", None, None)]
    kept = drop_exact_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted([tuple(r) for r in kept], key=str) == [(1, "a", "k", "r"), (None, "b", None, None)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_copy_groups(docs).count() == 0
    assert drop_exact_copies(docs).columns == docs.columns


def test_runs_without_python_and_shuffles_the_texts_once(spark):
    docs = spark.createDataFrame([(i, f"t{i % 4}", "", "") for i in range(20)], SCHEMA)
    plan = mark_exact_copies(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan
    assert plan.count("Exchange rangepartitioning") == 1
    assert "hashpartitioning(_prefix" not in plan
