"""Loading published tokenizers. Their files are read where the application starts."""

from __future__ import annotations

import os
from pathlib import Path

from tokenizers import Tokenizer

_SPACING_PROBE = " It's  a\ttest ,\r\n\n12 3 .\x0b\x0c é x "


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """The file `name` in `folder`, by default the one that TOKENIZER_DIR names."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def load_tokenizer(definition: str) -> Tokenizer:
    """A tokenizer from its JSON text, which takes whole texts and keeps to the task's one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        each.ids
        for each in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def encodes_words_independently(tokenizer: Tokenizer) -> bool:
    """Whether white space only separates tokens, so that a text's ids are those of its words."""
    whole, *parts = encode(tokenizer, [_SPACING_PROBE, *_SPACING_PROBE.split()])
    added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    return whole == sum(parts, []) and all(
        content.split() == [content] for content in added
    )
