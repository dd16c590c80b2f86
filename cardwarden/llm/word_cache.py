"""Token ids of whole texts, put together from the ids of their space-separated words.

Running text repeats its words, and no token of the supported vocabularies
reaches over a single space, so each task encodes a word once and then only
looks it up.  Ids are kept as little-endian unsigned 32-bit integers, the form
in which checksums and arrays take them without another conversion.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache
from struct import pack

from tokenizers import Tokenizer

LIMIT = 500_000
_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")


class WordIds(dict):
    """Word -> ids, filled on demand and emptied when ``LIMIT`` words are held.

    ``prefix`` is put before each word when it is encoded; ``plain`` holds the
    ids of text that follows another character directly.
    """

    def __init__(self, encode: Callable[[str], bytes], prefix: str = "", plain: WordIds | None = None):
        super().__init__()
        self.encode, self.prefix, self.plain = encode, prefix, self if plain is None else plain

    def __missing__(self, word: str) -> bytes:
        if self.prefix and (not word or word[0].isspace()):
            raise Spaces
        if "\n" in word:
            head, line, tail = word.partition("\n")
            if head and tail and not (head[-1].isspace() or tail[0].isspace()):
                return self[head] + self.plain[line] + self.plain[tail]
        if word[-1:] in (".", ",") and word[-2:-1].isalpha():
            ids = self[word[:-1]] + self.plain[word[-1]]
        else:
            ids = self.encode(self.prefix + word) if word else b""
        if len(self) >= LIMIT:
            self.clear()
        self[word] = ids
        return ids


class Spaces(LookupError):
    """White space beside a space: the words of this text can't be encoded one by one."""


def _byte_letters() -> str:
    """The characters by which byte-level vocabularies write the bytes 0 to 255."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(256, 512))
    return "".join(chr(b if b in shown else next(hidden)) for b in range(256))


@lru_cache(maxsize=4)
def text_encoder(path: str) -> Callable[[str], bytes]:
    """Encoder of whole texts for a ``tokenizers`` file, without special tokens added.

    Handles byte-level vocabularies, where a space belongs to the word after it,
    and vocabularies that drop white space.  Plain words go straight to the
    file's merge model; everything else runs through the whole tokenizer.
    """
    tokenizer = Tokenizer.from_file(path)
    letters = _byte_letters()
    lowers = tokenizer.normalizer is not None and tokenizer.normalizer.normalize_str("É") == "é"

    def encode(text: str) -> bytes:
        space = text[:1] == " " and keeps_spaces
        if _LETTERS.fullmatch(text, space):
            raw = text.lower() if lowers else text
            if space or not raw.isascii():
                raw = letters[32] + raw[1:] if space and raw.isascii() else raw.encode().decode("latin-1").translate(letters)
            ids = [t.id for t in tokenizer.model.tokenize(raw)]
        else:
            ids = tokenizer.encode(text, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)

    keeps_spaces = tokenizer.encode(" b", add_special_tokens=False).ids != tokenizer.encode("b", add_special_tokens=False).ids
    first = WordIds(encode)
    others = WordIds(encode, " ", first) if keeps_spaces else first

    def whole(text: str) -> bytes:
        head, *rest = text.split(" ")
        try:
            return first[head] + b"".join(map(others.__getitem__, rest))
        except Spaces:
            return encode(text)

    return whole
