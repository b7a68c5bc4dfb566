"""Token ids of whole texts, for byte-pair vocabularies with word ends.

Such a tokenizer drops white space, so a text's ids are those of its words in turn.
Texts repeat most of their words, and a worker therefore remembers the ids of the
words it has seen instead of running the merges again.
"""

from __future__ import annotations

import json
import os

import tiktoken
from tokenizers import Tokenizer

#: Words a worker remembers before it starts afresh; bounds its memory to about 300 MB.
REMEMBERED = 1_000_000
#: Marks that form one token group when they end a word of letters.
_MARKS = ".,;:!?"
#: Letters up to here are single code points in composed form with a plain lower case.
_LAST_LATIN = "İ"


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write each byte as a visible letter: itself, or the next free one from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}


class WordIds(dict):
    """Ids of a word (bytes, without white space) as little-endian unsigned 32-bit numbers.

    Words of plain Latin letters go through the merges alone, in which a zero byte
    stands for the word end.  Everything else, such as digits, other scripts and
    special tokens, takes the tokenizer's full path.
    """

    def __init__(self, path: str):
        self.full = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        end = model["end_of_word_suffix"]
        if not end:
            raise ValueError(f"{path} has no word ends, so its ids depend on white space")
        of, ranks = _byte_of_letter(), {}
        for token, number in model["vocab"].items():
            stem, closed = (token[: -len(end)], b"\0") if token.endswith(end) else (token, b"")
            ranks.setdefault(bytes(of[letter] for letter in stem) + closed, number)
        self.merges = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        text = word.decode()
        letters = text.rstrip(_MARKS)
        marks = text[len(letters):]
        if letters.isalpha() and max(letters) < _LAST_LATIN:
            ids = b"".join(i.to_bytes(4, "little") for i in self.merges.encode_ordinary(letters.lower() + "\0"))
            ids += self[marks.encode()] if marks else b""
        else:
            ids = b"".join(i.to_bytes(4, "little") for i in self.full.encode(text, add_special_tokens=False).ids)
        self[word] = ids
        return ids

    def of_text(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or "").encode().split()))


_loaded: dict[str, WordIds] = {}


def word_ids(path: str | None = None) -> WordIds:
    """This process's ids for the tokenizer file `path`, by default `word_bpe_49k.json` in `TOKENIZER_DIR`."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    if path not in _loaded:
        _loaded[path] = WordIds(path)
    return _loaded[path]
