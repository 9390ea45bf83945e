"""Single rules of dates, ids, lines, headings, stages and stored pointers, on small invented rows."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lakeinsight.functions.columns import event_date, line_count
from lakeinsight.session import checkpoint_root


def test_a_line_end_is_no_end_of_the_string(spark):
    df = spark.createDataFrame([("2025-06-01\n", "a\n\u2028"), ("2025-06-01", "a\n")], "ts string, text string")
    rows = df.select(event_date(F.col("ts")).isNull().alias("bad"), line_count(F.col("text")).alias("lines")).collect()
    assert [(r.bad, r.lines) for r in rows] == [(True, 2), (False, 1)]


def test_a_cluster_needs_a_shared_checkpoint_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))
