"""Prompts, model calls, retrieval and conversations with offline and failing backends."""

import os

from lakeinsight.functions.backends import HashingEmbedder, OllamaEmbedder, OllamaGenerator
from lakeinsight.operators.vectors import Manifest
from lakeinsight.sources.tables import read_table

M = Manifest()


def test_http_backends_with_injected_transport():
    calls = []

    def transport(url, payload, timeout):
        calls.append((url, payload))
        if url.endswith("/api/embed"):
            return {"embeddings": [[0.1, 0.2] for _ in payload["input"]]}
        return {"response": "ok:" + payload["prompt"]}

    assert OllamaEmbedder("e", 2, transport=transport).embed(["a", "b"]) == [[0.1, 0.2], [0.1, 0.2]]
    assert OllamaGenerator(transport=transport).generate("hi", "m", {"temperature": 0.1}) == "ok:hi"
    assert calls[1][1]["options"] == {"temperature": 0.1} and calls[1][1]["stream"] is False


def test_hashing_embedder_is_deterministic():
    e = HashingEmbedder("m", 16)
    a, b, z, blank = e.embed(["Hello world", "Hello world", "!!! 😀", "  "])
    assert a == b and len(a) == 16 and any(v != 0 for v in z) and all(v == 0 for v in blank)
