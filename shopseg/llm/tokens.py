"""Token ids of whole texts with a Hugging Face ``tokenizers`` file, word by word with reuse."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Encoded words kept for reuse in each Python worker (about 200 bytes each).
WORD_CACHE = 600_000
#: Control characters that Python takes for white space and the tokenizers don't.
SEPARATORS = re.compile("[\x1c-\x1f]")
#: Latin words, with the signs after them; each letter stands for itself when the tokenizer prepares a text.
LATIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([^\w\s']*)", re.ASCII)


class WordTokens:
    """Encodes texts as a tokenizer file does, keeping the ids of words met before.

    For tokenizers that split a text at white space and drop it before merging, so
    that a text's ids are the ids of its words; others are refused.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a Spark task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        if self._whole("a b\nc ") != self._whole("a") + self._whole("b") + self._whole("c"):
            raise ValueError(f"{path}: only tokenizers that drop white space are supported")
        self.model = self.tokenizer.model
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        latin = [chr(c) for c in range(256) if LATIN.fullmatch(chr(c)) and chr(c).isalpha()]
        self.letters = {ord(c): self._prepared(c) for c in latin}
        self.words: dict[str, bytes] = {}

    def _prepared(self, text: str) -> str:
        normal = self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text
        return "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal))

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _word(self, word: str) -> bytes:
        latin = LATIN.fullmatch(word)
        if any(t in word for t in self.special):
            ids = self._whole(word)
        elif latin and latin[1].isalpha() and latin[2].isascii():
            ids = b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(latin[1].translate(self.letters))])
            if latin[2]:
                ids += self.words.get(latin[2]) or self._word(latin[2])
        else:
            ids = self._whole(word)
        if len(word) < 64:
            self.words[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """A text's ids as little-endian unsigned 32-bit integers; null and empty texts have none."""
        if not text:
            return b""
        if SEPARATORS.search(text):
            return self._whole(text)
        split, words = text.split(), self.words
        try:
            return b"".join([words[w] for w in split])
        except KeyError:
            if len(words) > WORD_CACHE:
                words.clear()
            return b"".join([words.get(w) or self._word(w) for w in split])


@lru_cache(maxsize=4)
def load_tokens(path: str) -> WordTokens:
    return WordTokens(path)


def token_pieces(text: Column, tokenizer_path: str, end_id: int, length: int) -> Column:
    """A text's ids with an end id after them, cut into pieces of ``length`` ids; the last may be shorter.

    Returns array<binary>, four little-endian bytes an id. Null and empty texts give one piece, the end id.
    """

    def cut(texts: pd.Series) -> pd.Series:
        encode, end, size = load_tokens(tokenizer_path).encode, end_id.to_bytes(4, "little"), 4 * length

        def pieces(text):
            ids = encode(text) + end
            return [ids[at:at + size] for at in range(0, len(ids), size)]

        return texts.map(pieces)

    return F.pandas_udf(cut, "array<binary>")(text)
