"""Public tokenizer files: read once on Spark's driver, sent to the executors as text, loaded once per worker."""

from __future__ import annotations

import os
from functools import lru_cache
from pathlib import Path

from tokenizers import Tokenizer


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer's .json file; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@lru_cache(maxsize=4)
def load_tokenizer(text: str) -> Tokenizer:
    """The tokenizer of this content, without truncation or padding."""
    tokenizer = Tokenizer.from_str(text)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
