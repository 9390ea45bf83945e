"""Verdicts on answers. All questions, answers and replies are made up for the test."""

from lakeinsight.functions.backends import  OverlapJudge
from lakeinsight.sources.tables import read_table

ANSWERS = ("question_id long, category string, mode string, standalone string, answer string, error string, "
           "sources array<struct<rank:int,point_id:long,score:double,text:string>>")


class ReadingJudge:
    """Replies with the answer it is shown, after checking what else it is told."""

    def generate(self, prompt, model, options):
        assert "Question:\nWhy?\n\nSources:\nfirst\n\nsecond\n\nAnswer:\n" in prompt and options == {"temperature": 0.1} and model == "m"
        return prompt.rpartition("Answer:\n")[2]


def test_offline_judge():
    judge = lambda answer: OverlapJudge().generate(f"...\n\nSources:\nLakes hold water.\n\nAnswer:\n{answer}", "m", {})
    assert [judge("Lakes hold water"), judge("I do not know."), judge("Lakes are made of cheese")] == ["grounded", "declined", "ungrounded"]
