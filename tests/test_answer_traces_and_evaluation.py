"""Spans of our own answers, model options and calls, and retrieval measured against known answers."""

import json
import os

import pytest
from pyspark.sql import functions as F

from lakeinsight.functions.backends import EchoGenerator
from lakeinsight.operators import evaluation
from lakeinsight.sources.tables import read_table
from tests.oracle import assert_same

CONVERSATION = {"temperature": 0.1, "num_predict": 8096.0, "num_ctx": 4096.0, "top_p": 0.9, "top_k": 40.0, "repeat_penalty": 1.1}


class RecordingGenerator(EchoGenerator):
    """Notes every call in a file of its own, so that calls from all workers can be counted."""

    def generate(self, prompt, model, options):
        import uuid
        with open(f"{self.__dict__['folder']}/{uuid.uuid4().hex}", "w") as f:
            json.dump([prompt, options], f)
        return super().generate(prompt, model, options)


def questions(spark):
    """Invented questions: one-off ones, a conversation with two questions in its second turn, a failing one, a blank one."""
    rows = [(1, None, None, "simple", "What is a lake?"), (2, None, None, "simple", " fail here "), (3, 7, 0, "conversational", "Who reads it?"),
            (4, 7, 1, "conversational", "How fast?"), (5, 7, 1, "conversational", "How large?"), (6, 7, 2, "conversational", "And why?"),
            (7, None, None, "simple", "  "), (1, None, None, "simple", "What is a lake?")]
    return spark.createDataFrame([(*r, "c") for r in rows], "question_id long, conv_id long, turn int, mode string, question string, category string")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_retrieval_evaluation_equals_a_plain_computation(spark, data_root, tmp_dir, folder):
    data_dir = os.path.join(data_root, folder)
    tables = [read_table(spark, data_dir, t) for t in ("passages", "judged_questions", "relevance")]
    found = evaluation.retrieval_evaluation(*tables, f"{tmp_dir}/misses")
    assert_same(found, evaluation.RETRIEVAL_EVALUATION_SQL, data_dir)
    missed = spark.read.parquet(f"{tmp_dir}/misses").select("question_id").distinct().count()
    assert missed == found.where("k = 4").agg(F.sum(F.round((1 - F.col("hit_rate")) * F.col("questions")))).first()[0]


def test_retrieval_of_odd_vectors(spark, tmp_dir):
    passages = spark.createDataFrame([(1, "a", [1.0, 0.0]), (2, "b", [0.0, 0.0]), (3, "c", [0.0, 1.0]), (4, "d", None), (5, "e", [float("nan"), 1.0])],
                                     "passage_id long, text string, vector array<float>")
    asked = spark.createDataFrame([(1, "x", "q1", [1.0, 0.1]), (2, None, "q2", [0.0, 0.0]), (3, "x", "q3", [0.0, 1.0]), (4, "x", "q4", [1.0, 1.0])],
                                  "question_id long, category string, question string, vector array<float>")
    relevance = spark.createDataFrame([(1, 1), (1, 1), (1, 3), (2, 3), (3, 2), (3, 1), (4, 99), (98, 1)], "question_id long, passage_id long")
    found = evaluation.retrieval_evaluation(passages, asked, relevance, f"{tmp_dir}/misses", (1, 2), 2).collect()
    assert {tuple(r) for r in found} == {("x", 1, 2, 0.5, 0.25, 0.5), ("x", 2, 2, 1.0, 0.75, 0.75), (None, 1, 1, 0.0, 0.0, 0.0), (None, 2, 1, 0.0, 0.0, 0.0)}
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_dir}/misses").collect()] == [(2, None, "q2", 3, "c")]
