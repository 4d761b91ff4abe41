"""Cached encoding for word-level BPE, where a word always maps to the same token ids and is merged only once."""

from __future__ import annotations

import codecs
import re
import string
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain
from operator import attrgetter

import numpy as np
from tokenizers import Tokenizer

from twinledger.llm.arrays import (
    HASH_MULTIPLIER,
    expand_counts,
    is_run_start,
    view_unaligned_uint64,
)

# The preprocessing steps of a word-level BPE. They drop whitespace and process each word independently.
WORD_LEVEL_STEPS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}

# A word is "plain" if it contains only Latin-1 letters and this punctuation. Under the steps above, each run of letters
# or punctuation in a plain word is one pre-token. Any other word is passed to the library unsplit.
PLAIN_PUNCTUATION = set(string.punctuation) - set("'<")

SLOT_BITS = 21  # 64 MB
KEY_BYTES, SLOT_IDS = 15, 7
# The key stores the word itself, with its length in the last byte, so hash collisions cannot cause false cache hits.
_SLOT_DTYPE = np.dtype([("key", "<u8", 2), ("ids", "<u2", SLOT_IDS), ("count", "<u2")])

_SPACE, _LETTER, _MARK, _OTHER = range(4)
_BYTE_CLASSES = bytes(
    (
        _SPACE
        if byte.isspace()
        else (
            _LETTER
            if byte.isalpha()
            else _MARK if chr(*byte) in PLAIN_PUNCTUATION else _OTHER
        )
    )
    for byte in (bytes([code]) for code in range(256))
)
_LATIN_LETTERS = [letter for letter in map(chr, range(0xC0, 0x100)) if letter.isalpha()]
_LATIN_LEAD_BYTE = 0xC3
# Maps the second UTF-8 byte of a Latin-1 letter to that of its lowercase form, and any other byte to 0.
_LATIN_LOWER = np.zeros(256, np.uint8)
_LATIN_LOWER[[letter.encode()[1] for letter in _LATIN_LETTERS]] = list(
    "".join(_LATIN_LETTERS).lower().encode()[1::2]
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def is_word_level(parts: dict) -> bool:
    """Return whether a tokenizer's parsed JSON definition is compatible with `WordCache`."""
    return (
        all(parts[step] == expected for step, expected in WORD_LEVEL_STEPS.items())
        and not parts["model"].get("dropout")
        and len(parts["model"]["vocab"]) + len(parts["added_tokens"]) <= 1 << 16
        and all(
            re.fullmatch(r"<\S+", token["content"]) for token in parts["added_tokens"]
        )
    )


class WordCache:
    """A fixed-size hash table that caches the token ids of recently seen short words, with vectorized lookups."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._slots = np.zeros(1 << SLOT_BITS, _SLOT_DTYPE)
        self._encode_word = lru_cache(maxsize=1 << 15)(self._library_ids)
        byte_to_char = {}
        for letter in _LATIN_LETTERS:
            byte_to_char.update(
                zip(
                    letter.encode(),
                    tokenizer.pre_tokenizer.pre_tokenize_str(letter)[0][0],
                )
            )
        self._spelling = "".join(
            byte_to_char.get(code, chr(code)) for code in range(256)
        )

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the token ids of each UTF-8 text in a batch."""
        text = b" ".join([*texts, b""])
        lowered, starts, lengths, plain = _pre_tokenize(text)
        counts, ids = self._look_up(
            lowered + text + bytes(16), starts + len(text) * ~plain, lengths, plain
        )
        word_offsets = np.searchsorted(
            starts, np.cumsum([len(text) + 1 for text in texts[:-1]])
        )
        return np.split(ids, np.concatenate([[0], np.cumsum(counts)])[word_offsets])

    def _look_up(
        self, data: bytes, starts: np.ndarray, lengths: np.ndarray, plain: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's token count and the concatenated token ids, encoding any cache misses."""
        uint64_view = view_unaligned_uint64(data)
        key_low = uint64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        key_high = uint64_view[starts + 8] & _LOW_BYTE_MASKS[:8].take(
            lengths - 8, mode="clip"
        )
        key_high |= np.minimum(lengths, KEY_BYTES + 1).view(np.uint64) << 56
        slot_indices = (
            (key_low * HASH_MULTIPLIER ^ key_low >> 32 ^ key_high) * HASH_MULTIPLIER
            >> 64 - SLOT_BITS
        ).view(np.int64)
        slots = self._slots.take(slot_indices)
        misses = (slots["key"][:, 0] != key_low) | (slots["key"][:, 1] != key_high)
        plain, non_plain = np.flatnonzero(misses & plain), np.flatnonzero(
            misses & ~plain
        )
        misses = np.concatenate([plain, non_plain])
        uncached_words = [
            data[start : start + size]
            for start, size in zip(starts[misses].tolist(), lengths[misses].tolist())
        ]
        new_counts, new_ids = self._encode_anew(
            uncached_words[: len(plain)], uncached_words[len(plain) :]
        )

        id_buffer = np.concatenate([new_ids, slots["ids"].ravel()])
        counts = slots["count"].astype(np.int64)
        buffer_offsets = len(new_ids) + np.arange(len(slots)) * SLOT_IDS
        counts[misses], buffer_offsets[misses] = (
            new_counts,
            np.cumsum(new_counts) - new_counts,
        )
        cacheable = misses[(lengths[misses] <= KEY_BYTES) & (new_counts <= SLOT_IDS)]
        entries = np.empty(len(cacheable), _SLOT_DTYPE)
        entries["key"], entries["count"] = (
            np.stack([key_low[cacheable], key_high[cacheable]], axis=1),
            counts[cacheable],
        )
        entries["ids"] = id_buffer[
            buffer_offsets[cacheable, None] + np.arange(SLOT_IDS)
        ]
        self._slots.put(slot_indices[cacheable], entries)

        word_indices, token_offsets = expand_counts(counts)
        return counts, id_buffer[buffer_offsets[word_indices] + token_offsets]

    def _encode_anew(
        self, plain: list[bytes], non_plain: list[bytes]
    ) -> tuple[np.ndarray, np.ndarray]:
        pre_tokens = codecs.charmap_decode(b" ".join(plain), "strict", self._spelling)[
            0
        ].split()
        plain_tokens = list(map(self._tokenizer.model.tokenize, pre_tokens))
        non_plain_ids = [
            self._encode_word(word) if len(word) <= 64 else self._library_ids(word)
            for word in non_plain
        ]
        ids = chain(
            map(attrgetter("id"), chain.from_iterable(plain_tokens)), *non_plain_ids
        )
        return np.fromiter(
            map(len, plain_tokens + non_plain_ids), np.int64
        ), np.fromiter(ids, np.uint16)

    def _library_ids(self, word: bytes) -> list[int]:
        return self._tokenizer.encode_batch_fast(
            [word.decode(errors="replace")], add_special_tokens=False
        )[0].ids


def _pre_tokenize(text: bytes) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Return the lowercased text and the start, length and is-plain flag of each plain pre-token or non-plain word."""
    classes, lowered = (
        np.frombuffer(bytearray(raw), np.uint8)
        for raw in (text.translate(_BYTE_CLASSES), text.lower())
    )
    continuation_offsets = np.flatnonzero(lowered[:-1] == _LATIN_LEAD_BYTE) + 1
    continuation_offsets = continuation_offsets[
        _LATIN_LOWER[lowered[continuation_offsets]] > 0
    ]
    classes[continuation_offsets - 1] = classes[continuation_offsets] = _LETTER
    lowered[continuation_offsets] = _LATIN_LOWER[lowered[continuation_offsets]]

    starts = np.flatnonzero(is_run_start(classes))
    run_classes = classes[starts]
    word_indices = np.cumsum(run_classes == _SPACE)
    has_other = np.zeros(len(starts) + 1, bool)
    has_other[word_indices[run_classes == _OTHER]] = True
    run_classes[has_other[word_indices] & (run_classes != _SPACE)] = _OTHER
    starts = starts[is_run_start(run_classes)]
    run_classes = run_classes[is_run_start(run_classes)]
    non_space = np.flatnonzero(run_classes != _SPACE)
    return (
        lowered.tobytes(),
        starts[non_space],
        starts[non_space + 1] - starts[non_space],
        run_classes[non_space] != _OTHER,
    )
