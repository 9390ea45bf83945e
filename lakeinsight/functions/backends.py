"""Model backends: text embedders and text generators.

Each backend is a small picklable object that Spark ships to Python workers.
Operators call it on Arrow batches of bounded size (``batch_size`` texts per
call), so a cluster issues many small, independent requests rather than one
giant one. Two kinds are provided:

- Offline backends, deterministic functions of their input. They make every
  data path runnable without a model server (and are what the tests use), but
  say nothing about answer quality.
- HTTP backends for an Ollama-style server (``/api/embed``, ``/api/generate``).
  The transport is injectable, so they are tested without a server.
"""

from __future__ import annotations

import hashlib
import json
import re
import urllib.request
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

import numpy as np

Transport = Callable[[str, dict, float], dict]


def http_json_post(url: str, payload: dict, timeout: float) -> dict:
    """POST a JSON body and decode the JSON reply (the default transport)."""
    req = urllib.request.Request(url, data=json.dumps(payload).encode("utf-8"),
                                 headers={"Content-Type": "application/json"}, method="POST")
    with urllib.request.urlopen(req, timeout=timeout) as resp:
        return json.loads(resp.read().decode("utf-8"))


_TOKEN = re.compile(r"\w+", re.UNICODE)


@dataclass(frozen=True)
class HashingEmbedder:
    """Offline embedder: signed feature hashing of lower-cased word and word-pair tokens, L2-normalised.

    Equal texts give equal vectors; texts sharing words get positive cosine
    similarity. A text without word characters (only emoji or punctuation) is
    hashed by its non-space characters instead, so only blank text gives the
    zero vector.
    """

    model: str = "embed-large-v1"
    dimension: int = 128

    def _slot(self, token: str) -> tuple[int, float]:
        h = int.from_bytes(hashlib.blake2b(token.encode("utf-8"), digest_size=8).digest(), "little")
        return h % self.dimension, (1.0 if (h >> 63) & 1 else -1.0)

    def embed(self, texts: Sequence[str]) -> list[list[float] | None]:
        out = []
        for text in texts:
            if text is None:
                out.append(None)
                continue
            words = _TOKEN.findall(text.lower())
            tokens = words + [a + " " + b for a, b in zip(words, words[1:])]
            if not tokens:
                tokens = [c for c in text if not c.isspace()]
            vec = np.zeros(self.dimension, dtype=np.float64)
            for token in tokens:
                i, s = self._slot(token)
                vec[i] += s
            norm = np.linalg.norm(vec)
            out.append((vec / norm if norm > 0 else vec).astype(np.float32).tolist())
        return out


@dataclass(frozen=True)
class OllamaEmbedder:
    """Embeddings from an Ollama-compatible ``/api/embed`` endpoint."""

    model: str
    dimension: int
    base_url: str = "http://localhost:11434"
    timeout: float = 60.0
    transport: Transport = field(default=http_json_post)

    def embed(self, texts: Sequence[str]) -> list[list[float] | None]:
        reply = self.transport(f"{self.base_url}/api/embed", {"model": self.model, "input": list(texts)},
                               self.timeout)
        vectors = reply.get("embeddings") or []
        if len(vectors) != len(texts):
            raise ValueError(f"expected {len(texts)} embeddings, got {len(vectors)}")
        return [list(map(float, v)) if v is not None else None for v in vectors]


@dataclass(frozen=True)
class EchoGenerator:
    """Offline generator: a deterministic reply derived from the prompt.

    The reply names the model and quotes the prompt's last non-empty line, so
    tests can see which prompt produced which answer. ``fail_marker``: prompts
    containing it raise, to exercise error handling.
    """

    fail_marker: str | None = None

    def generate(self, prompt: str, model: str, options: dict) -> str:
        if self.fail_marker is not None and self.fail_marker in prompt:
            raise RuntimeError("model call failed")
        lines = [line.strip() for line in prompt.splitlines() if line.strip()]
        digest = hashlib.sha1(prompt.encode("utf-8")).hexdigest()[:8]
        return f"[{model} t={options.get('temperature')}] {lines[-1] if lines else ''} #{digest}"


@dataclass(frozen=True)
class OverlapJudge:
    """Offline judge of answers: compares the words of an answer with those of its sources.

    Reads prompts that end in an "Answer:" section after a "Sources:" section. An answer that admits not to know is
    'declined', one with at least ``shared`` of its distinct words in the sources 'grounded', any other 'ungrounded'.
    """

    shared: float = 0.8

    def generate(self, prompt: str, model: str, options: dict) -> str:
        before, _, answer = prompt.rpartition("\n\nAnswer:\n")
        if re.search(r"\b(do not|don't|cannot|can't) (know|tell|answer)\b", answer.lower()):
            return "declined"
        told, known = set(_TOKEN.findall(answer.lower())), set(_TOKEN.findall(before.partition("\n\nSources:\n")[2].lower()))
        return "grounded" if len(told & known) >= self.shared * len(told) else "ungrounded"


@dataclass(frozen=True)
class OllamaGenerator:
    """Completions from an Ollama-compatible ``/api/generate`` endpoint (non-streaming)."""

    base_url: str = "http://localhost:11434"
    timeout: float = 120.0
    transport: Transport = field(default=http_json_post)

    def generate(self, prompt: str, model: str, options: dict) -> str:
        reply = self.transport(f"{self.base_url}/api/generate",
                               {"model": model, "prompt": prompt, "stream": False, "options": options},
                               self.timeout)
        if "response" not in reply:
            raise ValueError(f"no response in reply: {reply}")
        return reply["response"]
