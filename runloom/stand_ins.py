"""Deterministic stubs for models and senders. Jobs use them by default for offline dry runs."""

import hashlib
import json
import re
import struct
import zlib

import numpy as np

from runloom.operators.external import Request

WORD = re.compile(r"[^ \t\n\r]+")

# From the PNG spec: the file signature, and the Up filter, which stores each row as a delta from the previous row.
PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
PNG_UP_FILTER = 2


def _chat_response(answer: str, total_tokens: int) -> str:
    choice = {"message": {"role": "assistant", "content": answer}}
    return json.dumps(
        {"object": "chat", "choices": [choice], "usage": {"total_tokens": total_tokens}}
    )


def echo_model(requests: list[dict]) -> list[str]:
    """Respond with the first ``max_tokens`` words of the last user message. Each word counts as one token."""
    responses = []
    for request in requests:
        turns = [
            (message["role"], WORD.findall(message["content"] or ""))
            for message in request["messages"]
        ]
        question = next(
            (words for role, words in reversed(turns) if role == "user"), []
        )
        answer = question[: request.get("max_tokens")]
        responses.append(
            _chat_response(
                " ".join(answer), sum(len(words) for _, words in turns) + len(answer)
            )
        )
    return responses


def first_choice_model(requests: list[dict]) -> list[str]:
    """Always respond with ``A``, as a baseline for multiple-choice evals. Each character counts as one token."""
    prompt_lengths = (
        sum(len(message["content"] or "") for message in request["messages"])
        for request in requests
    )
    return [_chat_response("A", length + 1) for length in prompt_lengths]


def plaid_painter(requests: list[dict]) -> list[bytes]:
    """Generate a striped grayscale PNG of the requested size for each request, seeded by the request's hash."""
    images = []
    for request in requests:
        digest = hashlib.sha256(json.dumps(request, sort_keys=True).encode()).digest()
        rng = np.random.default_rng(int.from_bytes(digest))
        rows, columns = (
            rng.integers(128, size=max(1, request[dim]), dtype=np.uint8)
            for dim in ("height", "width")
        )
        images.append(_encode_grayscale_png(rows[:, None] + columns))
    return images


def _encode_grayscale_png(pixels: np.ndarray) -> bytes:
    height, width = pixels.shape
    rows = np.insert(
        np.diff(pixels, axis=0, prepend=np.uint8(0)), 0, PNG_UP_FILTER, axis=1
    )
    chunks = (
        b"IHDR" + struct.pack(">2I5B", width, height, 8, 0, 0, 0, 0),
        b"IDAT" + zlib.compress(rows),
        b"IEND",
    )
    return PNG_SIGNATURE + b"".join(
        (len(c) - 4).to_bytes(4) + c + zlib.crc32(c).to_bytes(4) for c in chunks
    )


def flaky_sender(request: Request) -> None:
    """Simulate a send, failing attempt k if the k-th hex digit of the idempotency key's MD5 hash is 0 to 5."""
    digest = hashlib.md5(request.idempotency_key.encode()).hexdigest()
    if request.attempt <= len(digest) and digest[request.attempt - 1] in "012345":
        raise ConnectionError("the stand-in refused the request")


def no_wait(seconds: float) -> None:
    """Skip the backoff delay between retries."""
