"""Token ids of whole texts, with the ids of words seen before kept at hand.

Public tokenizers never merge across the white space between two words, nor
between a word and the punctuation after it. So a text is encoded word by word,
and the library runs only for words that a worker has not met yet.
"""

from __future__ import annotations

import os
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words, and as many word cores, that one Python worker remembers unless told otherwise.
REMEMBERED = 500_000
# Characters of text whose distinct words are looked up together.
STRETCH = 1 << 24
_TAIL = ".,!?;:#$%&*|"
_BREAKS = {" ", "\n"}
_OTHER_SPACE = {chr(c) for c in range(0x3001) if chr(c).isspace()} - _BREAKS
_ENCODERS: dict[tuple[str, bool, int], "TextEncoder"] = {}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


# The printable sign that byte-level vocabularies write for each byte: itself, or the next unused sign from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_SIGNS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
_SPACE_SIGN = chr(_BYTE_SIGNS[ord(" ")])


def _packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


class _Words(dict):
    def __init__(self, encode, most: int):
        super().__init__()
        self.encode = encode
        self.most = most

    def __missing__(self, key):
        ids = self.encode(key)
        if len(self) < self.most:
            self[key] = ids
        return ids


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, exactly as the tokenizer file would.

    ``keeps_space`` tells the two kinds apart: byte-level vocabularies whose tokens
    hold the space before a word, and those that drop white space.
    """

    def __init__(self, path: str, keeps_space: bool, remembered: int = REMEMBERED):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # Texts with one of these go to the library whole: the beginnings of its special
        # tokens, and white space other than single blanks and line ends.
        special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.marks = {re.match(r"[^A-Za-z]+", token)[0] if not token[:1].isalpha() else token for token in special if token} | _OTHER_SPACE | {a + b for a in _BREAKS for b in _BREAKS}
        self.keeps_space = keeps_space
        self.merge = self.tokenizer.model.tokenize
        self.cores = _Words(self._core, remembered)
        self.words = _Words(self._word, remembered)

    def whole(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _core(self, core: str) -> bytes:
        """A run of letters is one unit to the tokenizer, so only its merges have to run."""
        letters = core[1:] if self.keeps_space and core[:1] == " " else core
        if not letters.isalpha():
            return self.whole(core)
        if not self.keeps_space:
            lower = core.lower() if core.isascii() else "".join(map(str.lower, unicodedata.normalize("NFC", core)))
            if not lower.isalpha():  # some letters turn into a letter and a sign
                return self.whole(core)
            core = lower
        signs = core.replace(" ", _SPACE_SIGN) if core.isascii() else core.encode().decode("latin-1").translate(_BYTE_SIGNS)
        return _packed([x.id for x in self.merge(signs)])

    def _word(self, word: str) -> bytes:
        if self.keeps_space:
            if word[:1] == "\n":
                return self.cores["\n"] + (self._split(word[1:]) if len(word) > 1 else b"")
            return self._split(" " + word)
        return self._split(word)

    def _split(self, word: str) -> bytes:
        core = word.rstrip(_TAIL)
        if core != word and core and core[-1].lower()[-1].isalpha():
            return self.cores[core] + self.cores[word[len(core) :]]
        return self.cores[word]

    def _is_plain(self, text: str) -> bool:
        """Whether a text is words with one blank or line end between them, and nothing for the library to see whole."""
        return text != "" and text[0] not in _BREAKS and text[-1] not in _BREAKS and not any(mark in text for mark in self.marks)

    def encode(self, text: str) -> bytes:
        if not self._is_plain(text):
            return self.whole(text) if text else b""
        if not self.keeps_space:
            return b"".join(map(self.words.__getitem__, text.split()))
        first, *rest = text.replace("\n", " \n").split(" ")
        return b"".join([self._split(first), *map(self.words.__getitem__, rest)])

    def encode_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Like ``encode`` for each text in turn, but a word that many of them hold is looked up once."""
        stretch: list[str] = []
        size = 0
        for text in texts:
            if stretch and size + len(text) > STRETCH:
                yield from self._encode_stretch(stretch)
                stretch, size = [], 0
            stretch.append(text)
            size += len(text)
        yield from self._encode_stretch(stretch)

    def _encode_stretch(self, texts: list[str]) -> Iterator[bytes]:
        # The first word of a text has no blank before it and is encoded by itself.
        several = self.keeps_space and len(texts) > 1
        parts = [text.replace("\n", " \n").partition(" ") if several and self._is_plain(text) else None for text in texts]
        if not any(part and part[2] for part in parts):
            yield from map(self.encode, texts)
            return
        lists = pc.split_pattern(pa.array([part[2] or None if part else None for part in parts], pa.string()), " ")
        words = lists.flatten().dictionary_encode()
        # Joined and split, the distinct words become Python strings several times faster than one by one.
        distinct = pc.binary_join(pa.ListArray.from_arrays([0, len(words.dictionary)], words.dictionary), " ")[0].as_py().split(" ")
        ids = pa.array(map(self.words.__getitem__, distinct), pa.binary()).take(words.indices)
        _, offsets, data = ids.buffers()
        ends = np.frombuffer(offsets, np.int32)[np.r_[0, np.cumsum(lists.value_lengths().fill_null(0))]].tolist()
        for text, part, start, end in zip(texts, parts, ends[:-1], ends[1:], strict=True):
            yield self._split(part[0]) + data[start:end].to_pybytes() if part else self.encode(text)


def encoder(path: str, keeps_space: bool, remembered: int = REMEMBERED) -> TextEncoder:
    """The worker's encoder for a tokenizer file, loaded once."""
    key = (path, keeps_space, remembered)
    if key not in _ENCODERS:
        _ENCODERS[key] = TextEncoder(*key)
    return _ENCODERS[key]
