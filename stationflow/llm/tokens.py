"""Encoding with public tokenizer files, fast on text that repeats its words.

The byte-level tokenizers used here never join characters across the start of a run of
white space, nor a letter with the mark that follows it. A text can thus be cut at both, and each
piece encoded by the library once and remembered: most pieces of a corpus are common words.
Western words seen for the first time go straight to the library's BPE model, those of a text
together. Where white space has no ids, texts are first split at it, which is faster, and only new
words are cut further.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# A run of white space with the word after it, up to a mark that ends a clause. \x1c-\x1f are no
# white space to the tokenizers. The lower case of İ ends in a combining dot, which joins the mark.
MARKS = r'[.,;:!?)"#$%&*]'
PIECE = re.compile(rf" ?[A-Za-zß-öø-ÿ]++(?=[ {MARKS[1:]})|[^\S\x1c-\x1f]*+[^\W_İ]++(?={MARKS})|[^\S\x1c-\x1f]*+[\S\x1c-\x1f]++|[^\S\x1c-\x1f]+")
LONG_PIECE = 64
# Letters that every normaliser leaves alone or only lower-cases.
WESTERN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
SPACED_WORD = re.compile("[ \n][A-Za-zÀ-ÖØ-öø-ÿ]+")
SYMBOL_RUN = r"[^\s\p{L}\p{N}]+"

_PRINTED = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_OTHERS = [byte for byte in range(256) if byte not in _PRINTED]
#: How byte-level vocabularies spell the bytes that do not print: as the characters from 256 on.
BYTE_LETTERS = {byte: 256 + k for k, byte in enumerate(_OTHERS)}
_ALL_LETTERS = "".join(chr(BYTE_LETTERS.get(byte, byte)) for byte in range(256))
SPACE, LINE_END = _ALL_LETTERS[ord(" ")], _ALL_LETTERS[ord("\n")]
JOINED = re.compile(f"[^{SPACE}{LINE_END}][{SPACE}{LINE_END}]|{LINE_END}[^{SPACE}{LINE_END}]")


def byte_letters(text: str) -> str:
    """The bytes of a text as byte-level vocabularies spell them."""
    return text.encode().decode("latin-1").translate(_ALL_LETTERS)


def steps_of(settings: dict, kind: str, parts: str) -> list[dict]:
    """The steps of a tokenizer file's normaliser or pre-tokenizer."""
    step = settings.get(kind) or {}
    return step.get(parts, [step] if step else [])


def cuts_at_words(settings: dict) -> bool:
    """Whether a tokenizer file's settings let texts be cut into ``PIECE``s."""
    steps = steps_of(settings, "pre_tokenizer", "pretokenizers")
    added = settings.get("added_tokens") or []
    if not steps or any(s.get("add_prefix_space") for s in steps):
        return False
    first = steps[0]
    plain = first["type"] == "ByteLevel" and first.get("use_regex", True)
    plain = plain or first["type"] == "Split" and SYMBOL_RUN in first["pattern"].get("Regex", "")
    return plain and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(rf"\s|\w{MARKS}", t["content"]) for t in added)


class TextEncoder(dict):
    """Maps a piece of text to its ids as little-endian unsigned 32-bit integers.

    Remembers at most ``max_pieces`` short pieces, in two halves: when the newer one is full it takes the
    place of the older one. Pieces in use move back to the newer half, so common words stay.
    """

    def __init__(self, path: str, max_pieces: int = 1_000_000):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        self.by_piece = cuts_at_words(settings)
        self.tokenizer, self.max_pieces, self.older = Tokenizer.from_file(path), max_pieces, {}
        self.model = self.tokenizer.model
        steps = [s["type"] for s in steps_of(settings, "pre_tokenizer", "pretokenizers")]
        changes = [s["type"] for s in steps_of(settings, "normalizer", "normalizers")]
        self.lower, self.keeps_space = "Lowercase" in changes, steps == ["ByteLevel"]
        words = self.keeps_space or steps == ["Split", "ByteLevel"] and "Replace" in changes
        self.direct = self.by_piece and words and set(changes) <= {"NFC", "Replace", "Lowercase"}
        # New words are encoded together if no token joins a letter to the space or line end after it, or to
        # the line end before it. Tokens with Â do not count: no western letter has that byte.
        spelt = self.tokenizer.get_vocab(with_added_tokens=False) if self.direct and self.keeps_space and not changes else {}
        self.together = bool(spelt) and not any(JOINED.search(t) and "Â" not in t for t in spelt)
        self.opening = np.zeros(max(spelt.values(), default=0) + 1, bool)
        self.opening[[k for t, k in spelt.items() if t[0] in SPACE + LINE_END]] = True
        self.special = [t["content"].lower() for t in settings.get("added_tokens") or []]
        # Without ids for white space, a word has the same ids wherever it stands.
        self.by_word = self.direct and self.library_ids(" a \n b ") == self.library_ids("a") + self.library_ids("b")

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            ids = self.new_ids(piece)
        if len(piece) <= LONG_PIECE:
            self.make_room(1)
            self[piece] = ids
        return ids

    def make_room(self, pieces: int) -> None:
        if len(self) + pieces > max(1, self.max_pieces // 2):
            self.older = dict(self)
            self.clear()

    def learn(self, pieces: set[str]) -> None:
        """Encode the western words among new pieces in one call: a call costs more than a word."""
        words = [p for p in pieces if len(p) <= LONG_PIECE and p not in self.older and SPACED_WORD.fullmatch(p)]
        words = words[: self.max_pieces // 2]
        if len(words) < 2:
            return
        ids = np.array([token.id for token in self.model.tokenize(byte_letters("".join(words)))], "<u4")
        starts, packed = (4 * np.flatnonzero(self.opening[ids])).tolist(), ids.tobytes()
        self.make_room(len(words))
        self.update(zip(words, map(packed.__getitem__, map(slice, starts, [*starts[1:], len(packed)])), strict=True))

    def new_ids(self, piece: str) -> bytes:
        """Ids of a piece that is not remembered."""
        if self.direct and len(piece) <= LONG_PIECE and WESTERN_WORD.fullmatch(piece):
            word = piece if self.keeps_space else piece.lstrip(" ")
            word = word.lower() if self.lower else word
            return self[word] if word != piece else self.pack(self.model.tokenize(byte_letters(word)))
        parts = PIECE.findall(piece) if self.by_word else ()
        return b"".join(map(self.__getitem__, parts)) if len(parts) > 1 else self.library_ids(piece)

    def library_ids(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    @staticmethod
    def pack(tokens: list) -> bytes:
        return struct.pack(f"<{len(tokens)}I", *(token.id for token in tokens))

    def lowered(self, text: str) -> str:
        """The text in lower case if that leaves its ids as they are, else the text.

        Beyond Latin-1, lower case can depend on the letters around; special tokens are told by their case.
        """
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return text
        low = text.lower()
        return text if any(token in low for token in self.special) else low

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text (null: none), four bytes each."""
        if not text:
            return b""
        if self.by_word and not any(mark in text for mark in "\x1c\x1d\x1e\x1f"):
            return b"".join(map(self.__getitem__, (self.lowered(text) if self.lower else text).split()))
        if not self.by_piece:
            return self.__missing__(text)
        pieces = PIECE.findall(text)
        if not self.together:
            return b"".join(map(self.__getitem__, pieces))
        found = list(map(self.get, pieces))
        new = [k for k, ids in enumerate(found) if ids is None]
        self.learn({pieces[k] for k in new})
        for k in new:
            found[k] = self[pieces[k]]
        return b"".join(found)


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, kept for all tasks of a Python worker."""
    return TextEncoder(path)


def file_digest(path: str) -> str:
    """SHA-256 of a tokenizer file: its version."""
    with open(path, "rb") as file:
        return hashlib.sha256(file.read()).hexdigest()
