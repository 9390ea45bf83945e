"""Language, token counts and pieces against the libraries, and with odd texts."""

import os
import random

import pytest
from pyspark.sql import functions as F

from lakeinsight.llm.language import fit_language_model, language_of
from lakeinsight.llm.pieces import token_ids
from lakeinsight.llm.token_counts import token_counter

ODD = [None, "", " ", "a", "  two  spaces   here ", "it's we'll 'tis isn't''s O'Neil's\n\n 's", "日本語 テスト 12３४", "🙂🙂 é é ñ\x00\x1f\x85\u2028 x", "a<|endoftext|>b <|endoftext|>",
       "x" * 3000, "\t\tif x:\n    return 1\r\n", "ab " * 2000, " ".join(["word"] * 50), "end "]


def texts():
    r = random.Random(5)
    return ODD + ["".join(r.choices("abcdefgh '.,!\n  éüß日1２", k=r.randint(1, 200))) for _ in range(300)]


def tokenizer(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return os.path.join(folder, name)


def test_token_counts_are_those_of_the_library(spark):
    from tokenizers import Tokenizer

    path, rows = tokenizer("byte_bpe_50k.json"), list(enumerate(texts()))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.n for r in docs.select("doc_id", token_counter(docs, path, frequent=50).alias("n")).collect()}
    library = Tokenizer.from_file(path)
    assert got == {i: len(library.encode(t or "", add_special_tokens=False)) for i, t in rows}


def test_pieces_are_those_of_the_library_and_decode(spark):
    import sentencepiece

    path, rows = tokenizer("piece_bpe_32k.model"), list(enumerate([*texts(), "▁x"]))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = docs.select("doc_id", token_ids(docs, path).alias("p")).collect()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    assert {r.doc_id: r.p.ids for r in got} == {i: library.encode(t or "") for i, t in rows}
    assert all(r.p.restored == ("▁" not in (dict(rows)[r.doc_id] or "")) for r in got)


def test_languages_of_unseen_texts(spark):
    words = {"aa": "the and of to in is that it was for".split(), "bb": "der die das und ist nicht ein zu mit auf".split()}  # stand-ins for two languages
    r = random.Random(2)
    rows = [(i, " ".join(r.choices(words[lang], k=r.randint(3, 60))), lang) for i in range(300) for lang in words]
    table = spark.createDataFrame([(i, t, l, "x") for i, (_, t, l) in enumerate(rows)], "doc_id long, text string, lang string, score string")
    model = fit_language_model(table.where("doc_id < 400"), rows_per_language=100)
    found = table.where("doc_id >= 400").select("lang", language_of(table, model).alias("p")).collect()
    assert sum(f.lang == f.p.lang for f in found) / len(found) > 0.97
    odd = spark.createDataFrame([(0, None), (1, "12 !?"), (2, ""), (3, "und " * 400_000)], "doc_id long, text string")
    assert [(f.p.lang, f.p.score > 0.5) for f in odd.select(language_of(odd, model).alias("p")).collect()] == [("und", False)] * 3 + [("bb", True)]
    none = fit_language_model(table.where(F.lit(False)))
    assert {f.p.lang for f in odd.select(language_of(odd, none).alias("p")).collect()} == {"und"}
