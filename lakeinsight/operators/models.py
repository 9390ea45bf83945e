"""Run embedders and generators over DataFrame columns in bounded Arrow batches.

Model calls are side effects: a retried task or a second action calls the
model again. The UDFs are marked non-deterministic so Catalyst never
duplicates or reorders them, and jobs that must keep each response once
materialise the output (``materialize``) before using it twice.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeinsight.session import checkpoint_root, ship_package

#: Texts whose vectors a worker holds at once.
REPLY_ROWS = 500

#: When a call began (microseconds since 1970), how long it took, and its error. Texts embedded in one call share these.
CALL_FIELDS = [T.StructField("error", T.StringType()), T.StructField("started", T.LongType()), T.StructField("duration_ms", T.DoubleType())]
EMBEDDING_TYPE = T.StructType([T.StructField("vector", T.ArrayType(T.FloatType())), *CALL_FIELDS])
GENERATION_TYPE = T.StructType([T.StructField("response", T.StringType()), *CALL_FIELDS])


def _timed(call: Callable[[], object]) -> tuple[object, str | None, int, float]:
    """What ``call`` returns (None if it fails), its error, when it began and the milliseconds it took."""
    started, clock, result, error = time.time_ns() // 1000, time.perf_counter(), None, None
    try:
        result = call()
        if result is None:
            raise ValueError("empty reply")
    except Exception as exc:
        error = f"{type(exc).__name__}: {exc}"
    return result, error, started, 1000 * (time.perf_counter() - clock)


def embed_calls(df: DataFrame, text: Column, embedder, batch_size: int = 5) -> Column:
    """A struct Column (vector, error, started, duration_ms); all null for null texts.

    Texts go to the model ``batch_size`` at a time; a failing call leaves the vectors of its own batch null. Vectors are
    handed on after every ``REPLY_ROWS`` texts or so, since as Python numbers they take many times the memory of the texts.
    """
    ship_package(df.sparkSession)

    @F.pandas_udf(EMBEDDING_TYPE)
    def embed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        step = batch_size * max(1, REPLY_ROWS // batch_size)
        for texts in (batch.iloc[i:i + step] for batch in batches for i in range(0, len(batch), step)):
            out: list[tuple] = [(None, None, None, None)] * len(texts)
            given = [i for i, t in enumerate(texts) if t is not None]
            for start in range(0, len(given), batch_size):
                part = given[start:start + batch_size]
                vectors, *call = _timed(lambda part=part: embedder.embed([texts.iloc[i] for i in part]))
                for i, vector in zip(part, vectors or [None] * len(part), strict=True):
                    out[i] = (vector, call[0] or (None if vector is not None else "no vector for this text"), *call[1:])
            yield pd.DataFrame(out, columns=EMBEDDING_TYPE.names).astype({"started": "Int64"})

    return embed.asNondeterministic()(text)


def embed_column(df: DataFrame, text: Column, embedder, batch_size: int = 5) -> Column:
    """The embedder's vector for each text, null where the call failed."""
    return embed_calls(df, text, embedder, batch_size)["vector"]


def generate_column(df: DataFrame, prompt: Column, model: Column, temperature: Column, generator,
                    extra_options: dict | None = None) -> Column:
    """A struct Column (response, error, started, duration_ms); exactly one of the first two is null for each non-null prompt.

    The model gets ``extra_options`` and the temperature.
    """
    ship_package(df.sparkSession)
    options = dict(extra_options or {})

    @F.pandas_udf(GENERATION_TYPE)
    def generate(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for columns in batches:
            out = []
            for prompt, name, heat in zip(*columns, strict=True):
                if prompt is None:
                    out.append((None, None, None, None))
                    continue
                given = {**options, "temperature": None if pd.isna(heat) else float(heat)}
                text, *call = _timed(lambda prompt=prompt, name=name, given=given: generator.generate(prompt, name, given))
                out.append((None if text is None else str(text), *call))
            yield pd.DataFrame(out, columns=GENERATION_TYPE.names).astype({"started": "Int64"})

    return generate.asNondeterministic()(prompt, model, temperature)


def materialize(df: DataFrame, name: str = "materialized", compression: str = "snappy", **options: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later actions read the stored rows instead of recomputing (and re-calling
    models), and the lineage is cut, so a lost executor re-reads files rather
    than replaying model calls. ``options`` go to the Parquet writer.
    """
    import uuid

    path = f"{checkpoint_root(df.sparkSession)}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").options(compression=compression, **options).parquet(path)
    return df.sparkSession.read.parquet(path)
