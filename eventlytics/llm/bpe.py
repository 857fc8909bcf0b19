"""Byte-pair encoding of whole texts with public vocabularies, and decoding.

Texts are cut at blanks into chunks that encode independently.  Chunks not seen
before are encoded together: the symbols of all their words lie in one flat
array, each round finds the rank of every neighbouring pair by binary search over
the sorted pair keys, and every word merges its lowest-ranked pair.

A vocabulary file is the JSON of the ``tokenizers`` library: byte-level BPE, either
with the usual byte-level split or with a lower-casing split pattern and word ends.
Results equal that library's ``encode(text, add_special_tokens=False)`` and
``decode(ids, skip_special_tokens=False)``; special tokens spelled out in a text get
their own ids.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterable

import numpy as np
import regex

# White space of Unicode, as the inside of a character class and as letters.
BLANKS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
BLANK_LETTERS = {c for c in map(chr, range(0x3001)) if re.match(f"[{BLANKS}]", c)}
# The split pattern of byte-level vocabularies that name none themselves.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CACHED_CHUNKS = 800_000
_NO_RANK = np.iinfo(np.int32).max


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class BytePairEncoder:
    """Encodes texts to ids (as little-endian unsigned 32-bit bytes) and back."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, normalizer, split = spec["model"], spec["normalizer"], spec["pre_tokenizer"]
        vocab: dict[str, int] = model["vocab"]
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (vocab | self.specials).items()}
        self.lower = "Lowercase" in json.dumps(normalizer)
        self.joined_by_blank = spec["decoder"] is None
        parts = split.get("pretokenizers", [split])
        pattern = next((p["pattern"]["Regex"] for p in parts if p["type"] == "Split"), None)
        self.drops_blanks = pattern is not None
        blank_class = (pattern or BYTE_LEVEL_SPLIT).replace(r"[^\s", f"[^{BLANKS}").replace(r"\s", f"[{BLANKS}]").replace(r"\S", f"[^{BLANKS}]")
        self.pieces = regex.compile(blank_class + "|\n").findall
        self.chunks_of = re.compile(f"[^{BLANKS}]+" if self.drops_blanks else f" ?[^{BLANKS}]+|[{BLANKS}]+(?![^{BLANKS}])|[{BLANKS}]+").findall
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.specials)) + ")").split if self.specials else None

        suffix = model["end_of_word_suffix"] or ""
        self.inner = np.array([vocab[c] for c in byte_letters()], np.int32)
        self.final = np.array([vocab[c + suffix] for c in byte_letters()], np.int32)
        pairs = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"]], np.int64).reshape(-1, 3)
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.merged = keys[order], order.astype(np.int32), pairs[:, 2].astype(np.int32)

        letter_bytes = {c: bytes([b]) for b, c in enumerate(byte_letters())}
        self.token_bytes = {i: b"".join(letter_bytes.get(c, c.encode()) for c in t) for i, t in self.tokens.items()}
        self.known: dict[str, bytes] = {}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, found by binary search; pairs that never merge come last."""
        pairs = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        return np.where(self.keys[at] == pairs, self.ranks[at], _NO_RANK)

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of non-empty words in order, and how many each word has; merges run over all words at once."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        flat = np.frombuffer(b"".join(words), np.uint8)
        symbols, owner = self.inner[flat], np.repeat(np.arange(len(words), dtype=np.int32), sizes)
        ends = np.cumsum(sizes) - 1
        symbols[ends] = self.final[flat[ends]]
        ranks = np.append(self._ranks(symbols[:-1], symbols[1:]), _NO_RANK).astype(np.int32)
        ranks[ends] = _NO_RANK
        done = []
        while len(symbols):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lengths = np.diff(np.append(starts, len(symbols)))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            keep = lowest != _NO_RANK
            done.append((symbols[~keep], owner[~keep]))
            places = np.flatnonzero(keep & (ranks == lowest))
            if len(places) > 1 and (near := np.diff(places) == 1).any():
                # Of overlapping pairs (a letter repeated three times) every second one merges.
                order = np.arange(len(places))
                places = places[(order - np.maximum.accumulate(np.where(np.append(True, ~near), order, 0))) % 2 == 0]
            symbols[places] = self.merged[ranks[places]]
            ranks[places] = ranks[places + 1]
            keep[places + 1] = False
            moved = np.cumsum(keep)[places] - 1
            symbols, owner, ranks = symbols[keep], owner[keep], ranks[keep]
            # Only pairs beside a merged symbol have new ranks.
            changed = np.concatenate([moved, moved[moved > 0] - 1])
            changed = changed[changed + 1 < len(symbols)]
            changed = changed[owner[changed] == owner[changed + 1]]
            ranks[changed] = self._ranks(symbols[changed], symbols[changed + 1])
        symbols, owner = (np.concatenate(x) for x in zip(*done))
        return symbols[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))

    def _learn(self, chunks: list[str]) -> None:
        """Encode chunks not seen before; line ends keep them apart while they are split into words."""
        solid = [c for c in chunks if c[-1] not in BLANK_LETTERS]
        blank = [c for c in chunks if c[-1] in BLANK_LETTERS]
        text = "\n".join(solid)
        if self.lower:
            # Lower-casing goes letter by letter, so a capital sigma has one small form only.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        # A chunk of letters is one word; only the others need the split pattern.
        plain, mixed, origins = [], [], []
        for chunk, small in zip(solid, text.split("\n")):
            if small.lstrip(" ").isalpha():
                plain.append(small.encode())
                origins.append(chunk)
            else:
                mixed.append((chunk, small))
        pieces = self.pieces("\n".join(small for _, small in mixed))
        breaks = np.fromiter((p == "\n" for p in pieces), bool, len(pieces))
        owner = np.concatenate([np.arange(len(plain)), np.cumsum(breaks)[~breaks] + len(plain), np.arange(len(chunks) - len(blank), len(chunks))])
        words = plain + [p.encode() for p in pieces if p != "\n"] + [c.encode() for c in blank]
        origins += [chunk for chunk, _ in mixed] + blank
        if not words:
            self.known.update(dict.fromkeys(origins, b""))
            return
        ids, counts = self.encode_words(words)
        data = ids.astype("<u4").tobytes()
        bounds = np.append(0, np.cumsum(np.bincount(owner, counts, len(chunks)))).astype(np.int64) * 4
        self.known.update(zip(origins, map(data.__getitem__, map(slice, bounds[:-1].tolist(), bounds[1:].tolist()))))

    def _chunks(self, text: str) -> list[str]:
        if self.drops_blanks and not any(c in text for c in "\x1c\x1d\x1e\x1f"):
            return text.split()
        return self.chunks_of(text)

    def encode_batch(self, texts: Iterable[str | None], together: int = 256) -> Iterable[bytes]:
        """Ids of each text in order; null and empty texts have none."""
        texts = list(texts)
        for start in range(0, len(texts), together):
            rows = []
            for text in texts[start : start + together]:
                special = text and self.special_split and any(s in text for s in self.specials)
                parts = self.special_split(text) if special else [text or ""]
                rows.append([[p] if p in self.specials else self._chunks(p) for p in parts])
            if len(self.known) > CACHED_CHUNKS:
                self.known = {}
            self.known.update((s, np.array([i], "<u4").tobytes()) for s, i in self.specials.items())
            if new := list(set().union(*(chunks for row in rows for chunks in row)).difference(self.known)):
                self._learn(new)
            find = self.known.__getitem__
            for row in rows:
                yield b"".join(b"".join(map(find, chunks)) for chunks in row)

    def decode(self, ids: bytes) -> str:
        """Text of encoded ids, special tokens included."""
        numbers = np.frombuffer(ids, "<u4").tolist()
        if self.joined_by_blank:
            return " ".join(map(self.tokens.__getitem__, numbers))
        return b"".join(map(self.token_bytes.__getitem__, numbers)).decode("utf-8", "replace")


_LOADED: dict[str, BytePairEncoder] = {}


def encoder(path: str) -> BytePairEncoder:
    """The encoder of a vocabulary file, loaded once per process."""
    if path not in _LOADED:
        _LOADED[path] = BytePairEncoder(path)
    return _LOADED[path]
