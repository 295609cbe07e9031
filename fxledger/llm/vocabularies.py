"""Tokenizer files and what they have in common."""

from __future__ import annotations

import functools
import os
import re

import tokenizers

#: True for texts of long-established characters.  On these, every Unicode version
#: agrees what letters, digits and white space are, so a text may be cut into
#: pre-tokens here.  Other texts go through the tokenizer library whole.
PLAIN_TEXT = re.compile(
    "[\t\n\r -~¡-ɏΑ-ΡΣ-ωЀ-ҁא-ת"
    "‐-‧€ぁ-ゖァ-ヺ一-龥가-힣]*").fullmatch


def tokenizer_file(name: str) -> str:
    """The path of ``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@functools.lru_cache(maxsize=4)
def library_tokenizer(path: str) -> tokenizers.Tokenizer:
    """The tokenizer in ``path``, loaded once per Python process, on one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = tokenizers.Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
