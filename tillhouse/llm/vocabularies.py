"""Locate and read the vocabulary files of public tokenizers.

Files are read once on the driver and shipped to the executors in the task closure.
"""

from __future__ import annotations

import os
from pathlib import Path

WORD_BPE_FILE = "word_bpe_49k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"

MAX_FILE_BYTES = 64 << 20


def read_vocabulary(path: str | os.PathLike) -> bytes:
    """Read a vocabulary file as bytes. A bare file name is resolved relative to ``TOKENIZER_DIR``."""
    resolved_path = (
        Path(path) if os.path.dirname(path) else Path(os.environ["TOKENIZER_DIR"], path)
    )
    if resolved_path.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{resolved_path} is too large to send to every executor")
    return resolved_path.read_bytes()
