"""Token ids of whole texts, for jobs that write or pack them.

Reads the same byte-level BPE files as the ``tokenizers`` library and gives the same ids; the merging
runs in ``tiktoken``, which takes about a sixth of the time on long texts.  It refuses very long runs of
white space; such texts go through the library's own encoder.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import tiktoken

from tabshift.llm.bpe import PRE_TOKENS, TextEncoder, byte_alphabet


@lru_cache(maxsize=1)
def load(path: str) -> tiktoken.Encoding:
    """Encoding of a byte-level BPE file whose ids grow with the age of their merges."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    alphabet = byte_alphabet()
    ranks = {bytes(alphabet[c] for c in name): i for name, i in spec["model"]["vocab"].items()}
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    return tiktoken.Encoding("file", pat_str=PRE_TOKENS.pattern, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=1)
def any_text_encoder(path: str) -> TextEncoder:
    return TextEncoder(path)


def token_ids(path: str, text: str, end_id: int) -> np.ndarray:
    """Ids of ``text`` with ``end_id`` behind them; strings of special tokens become those tokens."""
    try:
        ids = load(path).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # the pattern's stack is too small for this text
        ids = np.frombuffer(next(any_text_encoder(path).encode([text])), "<u4")
    return np.append(ids, np.uint32(end_id)).astype("<u4", copy=False)
