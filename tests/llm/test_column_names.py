"""Operators that keep rows keep all their columns, whatever the names."""

import pytest
from pyspark.sql import functions as F

from plantstream.llm.exact_dedup import drop_copies
from plantstream.llm.jaccard_join import drop_near_copies
from plantstream.llm.word_runs import collapse_runs

NAMES = ["doc_id", "text", "text digest", "possible copy", "a.b", "sha", "hit", "row", "keep_id"]


@pytest.mark.parametrize("operator, kept", [(drop_copies, {2, 3}), (drop_near_copies, {1, 3}), (collapse_runs, {1, 2, 3})])
def test_names_never_clash(spark, operator, kept):
    same = " ".join(f"word{i}" for i in range(30))
    rows = [(i, text, *(f"{name} {i}" for name in NAMES[2:])) for i, text in ((1, same), (2, same), (3, "other"))]
    docs = spark.createDataFrame(rows, NAMES).withColumn("doc_id", F.col("doc_id").cast("long"))
    found = operator(docs)
    assert found.columns == docs.columns or set(found.columns) == set(NAMES)
    left = {r.doc_id: [r[name] for name in NAMES[2:]] for r in found.collect()}
    assert left == {i: [f"{name} {i}" for name in NAMES[2:]] for i in kept}
