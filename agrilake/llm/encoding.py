"""Token ids exactly as the tokenizer library gives them, encoding each distinct word once.

Two kinds of pre-tokenizer never join text across a single space between words: the
byte-level one, which gives the space to the word after it, and one that drops white space.
With these a text's ids are its words' ids in order, so words are encoded once and looked up
after that. Any other tokenizer, and any text with unusual white space, is encoded whole.

Words of plain letters go straight to the tokenizer's merging model, which needs no
pre-tokenizer for them. All other words take the library's whole way.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np

# Distinct words an encoder keeps between calls: some 90 MB.
REMEMBERED_WORDS = 450_000
# White space of the library's regular expressions, other than space and line feed.
_OTHER_SPACE = re.compile("[\t\v\f\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
# White space after which a byte-level tokenizer joins other pieces than single words.
_WIDE_SPACES = ["  ", " \n", "\n\n\n", "\n\n "]

# Latin letters whose lower case and normal form don't depend on their neighbours.
_LETTERS = "[A-Za-zÀ-ÖØ-öø-įı-ɏ]+"
# A word of such letters, and signs after it that are one piece of their own.
_CUT = re.compile(f"(\n?)({_LETTERS})([!-&(-/:-@[-`{{-~]*)")

_encoders: dict[tuple[str, bool], Encoder] = {}


def byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class _Known(dict[str, bytes]):
    """Ids of words. One that is missing gets an empty array, to be filled once all missing ones are known."""

    def __init__(self, items: Iterable[tuple[str, bytes]] = ()):
        super().__init__(items)
        self.asked: dict[str, bytearray] = {}

    def __missing__(self, word: str) -> bytearray:
        return self.asked.setdefault(word, bytearray())


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without added special tokens.

    With ``plain_specials`` a special token's name inside a text is ordinary text.
    """

    def __init__(self, path: str, plain_specials: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        os.environ.setdefault("RAYON_NUM_THREADS", "1")
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self._tokenizer = Tokenizer.from_str(json.dumps(spec))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = plain_specials
        before = spec.get("pre_tokenizer") or {}
        steps = before.get("pretokenizers", [before])
        cuts = steps[0].get("type") == "Split" and steps[0].get("behavior") == "Removed" and steps[0].get("invert")
        plain = all(not t.get("lstrip") and not t.get("rstrip") for t in spec.get("added_tokens", []))
        self._drops_space = bool(plain and cuts and "\\s" in json.dumps(spec.get("normalizer")))
        self._gives_space = bool(
            plain
            and not spec.get("normalizer")
            and before.get("type") == "ByteLevel"
            and before.get("use_regex", True)
            and not before.get("add_prefix_space")
        )
        self._letters = byte_letters()
        self._line_feed = self._whole(["\n"])[0]
        self._wide = _WIDE_SPACES + ([] if plain_specials else [t["content"] for t in spec.get("added_tokens", [])])
        self._known = _Known()

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in found]

    def _learn(self) -> None:
        """Find the ids of the words asked for, as ``encode`` cuts them; one that opens a line begins with a line feed."""
        asked, known, drops_space = self._known.asked, self._known.get, self._drops_space
        cut, merge, letters = _CUT.fullmatch, self._tokenizer.model.tokenize, self._letters
        found, merged, ends, others = {}, {}, {"": b""}, []
        for word in asked:
            parts = cut(word)
            if not parts:
                others.append(word)
                continue
            opens, bare, signs = parts.groups()
            if drops_space:
                bare = bare.lower()
            # Many words differ from one met before only in case or in the signs after them.
            ids = merged.get(opens + bare) or (None if opens else known(bare))
            if ids is None:
                form = bare if bare.isascii() else bare.encode().decode("latin-1").translate(letters)
                if not drops_space and not opens:
                    form = letters[32] + form
                ids = array("I", [t.id for t in merge(form)]).tobytes()
                ids = merged[opens + bare] = self._line_feed + ids if opens else ids
            if signs not in ends:
                ends[signs] = self._whole([signs])[0]
            found[word] = ids + ends[signs]
        texts = others if drops_space else [w if w[:1] == "\n" else " " + w for w in others]
        found.update(zip(others, self._whole(texts)))
        for word, ids in found.items():
            asked[word][:] = ids
        self._known.update(found)
        asked.clear()

    def _word_ids(self, parts: list[list[str]]) -> list[list[bytes | bytearray]]:
        if len(self._known) > REMEMBERED_WORDS:
            # Frequent words are met first, so the later half goes.
            self._known = _Known(islice(self._known.items(), REMEMBERED_WORDS // 2))
        found = [list(map(self._known.__getitem__, p)) for p in parts]
        self._learn()
        return found

    def forget(self) -> None:
        """Free the memory that the words met so far take."""
        self._known = _Known()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text."""
        if self._drops_space:
            return [b"".join(ids) for ids in self._word_ids([t.replace("\n", " ").split(" ") for t in texts])]
        if not self._gives_space:
            return self._whole(texts)
        parts, whole = [], []
        for i, text in enumerate(texts):
            if text[-1:] in ("", " ", "\n") or _OTHER_SPACE.search(text) or any(map(text.__contains__, self._wide)):
                whole.append(i)
                parts.append([])
            else:
                # Words carry the space before them; the first of a line carries its line feed.
                parts.append(("\n" + text.replace("\n", " \n")).split(" "))
        # The first word's line feed was added here and goes again.
        ids = [b"".join(p)[4:] for p in self._word_ids(parts)]
        for i, found in zip(whole, self._whole([texts[i] for i in whole])):
            ids[i] = found
        return ids

    def word_tokens(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per text, the characters and the tokens of each word, words being parted by one character.

        A tokenizer that joins text across spaces gives one entry, the whole text.
        """
        if not self._drops_space:
            return [(np.array([len(t)]), np.array([len(ids) // 4])) for t, ids in zip(texts, self.encode(texts))]
        found = []
        parts = [t.replace("\n", " ").split(" ") for t in texts]
        for words, ids in zip(parts, self._word_ids(parts)):
            widths = np.fromiter(map(len, words), np.int32, len(words))
            found.append((widths, np.fromiter(map(len, ids), np.int32, len(words)) // 4))
        return found


def encoder(path: str, plain_specials: bool = False) -> Encoder:
    """The encoder of a tokenizer file, kept for the life of the process."""
    if (path, plain_specials) not in _encoders:
        _encoders[path, plain_specials] = Encoder(path, plain_specials)
    return _encoders[path, plain_specials]


def in_slices(texts: list[str], characters: int = 4_000_000) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about so many characters together, at least one text each."""
    start, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text)
        if held >= characters:
            yield start, i + 1
            start, held = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
