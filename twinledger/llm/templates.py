"""Encode text as a template, replacing numbers, names and units with typed placeholders.

"Mia runs 12 km" and "Jo Ann runs twenty-five miles" both become ``<name> runs <number> <unit>``.
Words and placeholders are stored as 64-bit codes whose lowest bits hold the token kind.

Any capitalized word is treated as a name, which is cheap and misses none. `TextEncoding.kinds` filters out the false
positives, and runs only on the much smaller set of benchmark items.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Collection, Iterator
from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np

from twinledger.llm.arrays import HASH_MULTIPLIER, is_run_start
from twinledger.llm.corpus import passages

WORD, NUMBER, NAME, UNIT, PAUSE = range(5)
KIND_BITS = 0b111

NUMBER_WORDS = frozenset(
    """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    dozen""".split()
)
# Names and symbols for units of currency, length, mass, volume, time and physics. Names may take a plural "s".
UNIT_NAMES = frozenset(
    """dollar cent euro pound yen yuan rupee peso franc millimeter millimetre centimeter centimetre meter metre
    kilometer kilometre inch inches foot feet yard mile acre hectare milligram gram kilogram kilo ounce ton tonne
    milliliter millilitre liter litre gallon quart pint cup second minute hour day week month year decade percent degree
    celsius fahrenheit kelvin watt kilowatt volt ampere joule calorie byte kilobyte megabyte gigabyte""".split()
)
UNIT_SYMBOLS = frozenset(
    "$ € £ ¥ % ° usd eur gbp mm cm m km ft yd mg g kg oz lb lbs ml l sec min h hr hrs mph".split()
)
# Words that are capitalized only because they start a sentence.
SENTENCE_OPENERS = frozenset(
    """a after all an and are as at before but by calculate can compute did do does each every find for from given he
    her his how i if in is it its let of on she since so suppose that the their then there these they this to was we
    what when where which while who why with you
    das der die ein eine wenn wie welche wer combien quel quelle si un une cuál cuántos qué una""".split()
)
# Tokens that mark the preceding sentence-initial word as a command or heading: "Name the", "Solve for", "Question:".
COMMAND_FOLLOWERS = frozenset(
    "a all an each every for how if the that these this those what whether which why :".split()
)
# German capitalizes every noun. Determiners precede common nouns but not names, which helps distinguish the two.
GERMAN_DETERMINERS = frozenset(
    """der die das den dem des ein eine einen einem einer eines kein keine keinen jede jeder jedes jeden diese dieser
    dieses diesen diesem sein seine seinen seiner seinem ihr ihre ihren ihrer ihrem alle viele mehrere einige pro im ins
    zum zur vom beim""".split()
)
GERMAN_WORDS = GERMAN_DETERMINERS.union(
    "und oder nicht ist sind hat haben wird mit von für auf aus durch wie".split()
)

SENTENCE_ENDS = frozenset(".:!?\n")
PAUSE_PUNCTUATION = ".,:;!?\n"
OPERATORS = "+−×÷=<>^√"
# Also used for dashes, bullets and emphasis, so these count as operators only between numbers written in digits.
AMBIGUOUS_OPERATORS = "-*/"
DIGIT_SEPARATORS = ".,/"
UNSPACED_SCRIPTS = range(0x3040, 0x3100), range(
    0x3400, 0xA000
)  # Kana and Han, where each character is one token

# Sentinel token inserted between texts that are encoded together, so that no window spanning two texts can match.
_TEXT_SEPARATOR = "\0"
_GAP, _LETTER, _DIGIT, _SINGLE, _DOUBTFUL = range(5)
_NUM_CODE_POINTS = 0x20000
_HASH_MULTIPLIER_INVERSE = np.uint64(pow(int(HASH_MULTIPLIER), -1, 1 << 64))


class TextEncoding(NamedTuple):
    """A verbatim or template encoding of a text: the ``codes`` to match, and each code's ``bounds`` in ``words``."""

    as_template: bool
    codes: np.ndarray
    words: np.ndarray | None = None
    bounds: tuple[np.ndarray, np.ndarray] | None = None

    def window_hashes(
        self, widths: Collection[int]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each width with the hashes of all sliding windows of that many codes."""
        codes = self.codes.view(np.uint64)
        hashes = np.full(len(codes), 1 + self.as_template, np.uint64)
        for width in range(1, min(max(widths, default=0), len(codes)) + 1):
            hashes = (
                hashes[: len(codes) - width + 1] * HASH_MULTIPLIER ^ codes[width - 1 :]
            )
            if width in widths:
                yield width, hashes.view(np.int64)

    def values(self, position: int, width: int) -> list[bytes]:
        """Return the word hashes that fill each placeholder in a window, and empty bytes for every other code."""
        if not self.as_template:
            return [b""] * width
        columns = (
            column[position : position + width].tolist()
            for column in (self.codes, *self.bounds)
        )
        return [
            self.words[start:end].tobytes() if code & KIND_BITS else b""
            for code, start, end in zip(*columns)
        ]

    def words_before(self) -> np.ndarray:
        """Return each code's position in the verbatim encoding of the same text."""
        lengths = (
            self.bounds[1] - self.bounds[0]
            if self.as_template
            else np.ones(len(self.codes), int)
        )
        return np.cumsum(lengths) - lengths

    def kinds(self) -> list[int]:
        """Return each code's placeholder kind, or `WORD` if it must match literally.

        A command at the start of a sentence is reclassified from `NAME` to `WORD`. So is any capitalized word in a
        German text, unless it starts a sentence, or occurs more than once and never follows a determiner or number.
        """
        kinds = (self.codes & KIND_BITS).tolist()
        values = self.values(0, len(self.codes))
        if NAME not in kinds:
            return kinds
        words = [*self.words.tolist(), None]
        positions_by_value = defaultdict(list)
        for pos in np.flatnonzero(self.codes == NAME).tolist():
            positions_by_value[values[pos]].append(pos)
        starts, ends = self.bounds
        is_german = len(_hash_words(GERMAN_WORDS).intersection(words)) > 1

        def starts_sentence(pos: int) -> bool:
            return pos == 0 or words[starts[pos] - 1] in _hash_words(SENTENCE_ENDS)

        def is_command(pos: int) -> bool:
            before_number = (
                kinds[pos + 1 : pos + 2] == [NUMBER] and ends[pos] == starts[pos + 1]
            )
            is_single_word = ends[pos] - starts[pos] == 1
            return (
                starts_sentence(pos)
                and is_single_word
                and (
                    before_number or words[ends[pos]] in _hash_words(COMMAND_FOLLOWERS)
                )
            )

        def follows_determiner(pos: int) -> bool:
            lookback = (
                2 if kinds[pos - 1] == WORD else 1
            )  # Allow for an adjective in between.
            preceding = words[max(0, starts[pos] - lookback) : starts[pos]]
            return kinds[pos - 1] == NUMBER or not _hash_words(
                GERMAN_DETERMINERS
            ).isdisjoint(preceding)

        def is_name(positions: list[int]) -> bool:
            is_noun = (
                is_german
                and not any(map(starts_sentence, positions))
                and (len(positions) == 1 or any(map(follows_determiner, positions)))
            )
            return not is_noun and not all(map(is_command, positions))

        names = {
            value
            for value, positions in positions_by_value.items()
            if is_name(positions)
        }
        return [
            WORD if kind == NAME and value not in names else kind
            for kind, value in zip(kinds, values)
        ]

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map positions in a multi-text encoding to text indices and offsets within those texts."""
        starts = np.append(
            0, np.flatnonzero(self.codes == _tokenize(_TEXT_SEPARATOR)[0]) + 1
        )
        text_indices = np.searchsorted(starts, positions, "right") - 1
        return text_indices, positions - starts[text_indices]


def encode_texts(*texts: bytes) -> tuple[TextEncoding, TextEncoding]:
    """Return the verbatim and template encodings. Both ignore case, spacing and punctuation, but keep operators.

    Names are detected by capitalization, so only the verbatim encoding is fully case-insensitive. In the template,
    adjacent tokens of the same kind with no punctuation between them, as in "twenty five", fill a single placeholder.
    """
    text = _TEXT_SEPARATOR.join(
        text.decode(errors="replace").replace(_TEXT_SEPARATOR, " ") for text in texts
    )
    text = unicodedata.normalize("NFKC", text).replace("ß", "ss")
    words, kinds = map(
        np.concatenate,
        zip(*map(_classify_tokens, passages(text, rf"[^\w{DIGIT_SEPARATORS}]"))),
    )
    boundaries = np.append(
        np.flatnonzero((kinds == WORD) | is_run_start(kinds)), len(kinds)
    )
    is_content = kinds[boundaries[:-1]] != PAUSE
    starts = boundaries[:-1][is_content]
    ends = boundaries[1:][is_content]
    codes = np.where(kinds[starts] == WORD, words[starts], kinds[starts])
    return TextEncoding(False, words[kinds != PAUSE]), TextEncoding(
        True, codes, words, (starts, ends)
    )


def encode_item(text: bytes) -> tuple[TextEncoding, TextEncoding, TextEncoding]:
    """Return both `encode_texts` encodings of an item, plus its template with the first letter's case swapped.

    The extra template is needed because quoting an item may change the case of its first letter.
    """
    stripped = text.decode(errors="replace").lstrip()
    return (
        *encode_texts(text),
        encode_texts((stripped[:1].swapcase() + stripped[1:]).encode())[1],
    )


@cache
def _hash_words(words: frozenset[str]) -> frozenset[int]:
    return frozenset(_tokenize(" ".join(words))[0].tolist())


def _classify_tokens(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and kind of each token. Plural units get the hash of their singular form."""
    words, kinds = _tokenize(text)
    lexicon_hashes, canonical_hashes, lexicon_kinds = _build_lexicon()
    indices = np.minimum(
        np.searchsorted(lexicon_hashes, words), len(lexicon_hashes) - 1
    )
    in_lexicon = lexicon_hashes[indices] == words
    return np.where(in_lexicon, canonical_hashes[indices], words), np.where(
        in_lexicon, lexicon_kinds[indices], kinds
    )


def _tokenize(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's case-insensitive hash and the kind inferred from its first character."""
    characters = np.frombuffer(text.encode("utf-32-le"), "<u4")
    class_table, lowercase_table, kind_table = _build_character_tables()
    classes = class_table.take(characters, mode="clip")
    between_digits = (
        np.flatnonzero((classes[:-2] == _DIGIT) & (classes[2:] == _DIGIT)) + 1
    )
    classes[
        between_digits[
            np.isin(characters[between_digits], list(map(ord, DIGIT_SEPARATORS)))
        ]
    ] = _DIGIT
    starts = np.flatnonzero(is_run_start(classes) | (classes == _SINGLE))

    # Polynomial hash: each character is weighted by a power for its position in the text. Multiplying a token's sum
    # by the inverse power makes it independent of the token's start offset.
    powers, inverses = _hash_powers(len(characters).bit_length())
    sums = np.add.reduceat(
        lowercase_table.take(characters, mode="clip") * powers[: len(characters)],
        starts,
    )
    sums = sums[classes[starts] != _GAP]
    starts = starts[classes[starts] != _GAP]
    is_digit = np.pad(classes[starts] == _DIGIT, 1)
    is_token = (classes[starts] != _DOUBTFUL) | is_digit[:-2] & is_digit[2:]
    sums = sums[is_token] * inverses[starts[is_token]]
    starts = starts[is_token]
    hashes = ((sums ^ sums >> 32) * HASH_MULTIPLIER << 3).view(np.int64)
    return hashes, kind_table.take(characters[starts], mode="clip")


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build lookup tables by code point: character class, lowercase form, and the kind of a token starting with it."""
    characters = np.arange(_NUM_CODE_POINTS, dtype=np.uint32).view("U1")
    classes = np.select(
        [np.strings.isalpha(characters), np.strings.isdigit(characters)],
        [_LETTER, _DIGIT],
        _GAP,
    )
    symbols = [
        *PAUSE_PUNCTUATION,
        *OPERATORS,
        _TEXT_SEPARATOR,
        *(symbol for symbol in UNIT_SYMBOLS if not symbol.isalpha()),
    ]
    for code_points in (list(map(ord, symbols)), *UNSPACED_SCRIPTS):
        classes[code_points] = _SINGLE
    classes[list(map(ord, AMBIGUOUS_OPERATORS))] = _DOUBTFUL
    lowercase = np.array(
        [ord(chr(code).casefold()[0]) + 1 for code in range(_NUM_CODE_POINTS)],
        np.uint64,
    )
    kinds = np.select(
        [classes == _DIGIT, np.strings.isupper(characters)], [NUMBER, NAME], WORD
    )
    return classes.astype(np.uint8), lowercase, kinds


@cache
def _build_lexicon() -> np.ndarray:
    """Return the sorted hashes of the known words, the hashes of their canonical forms, and their kinds."""
    units = UNIT_NAMES | UNIT_SYMBOLS
    words_by_kind = {
        WORD: SENTENCE_OPENERS,
        NUMBER: NUMBER_WORDS,
        UNIT: units,
        PAUSE: PAUSE_PUNCTUATION,
    }
    entries = [
        (word, word, kind) for kind, words in words_by_kind.items() for word in words
    ]
    entries += [(f"{unit}s", unit, UNIT) for unit in UNIT_NAMES]
    hashed = (
        (*_tokenize(f"{word} {canonical}")[0], kind)
        for word, canonical, kind in entries
    )
    return np.array(sorted(hashed)).T.copy()


@lru_cache(maxsize=4)
def _hash_powers(bits: int) -> tuple[np.ndarray, ...]:
    return tuple(
        np.cumprod(np.full(1 << bits, factor))
        for factor in (HASH_MULTIPLIER, _HASH_MULTIPLIER_INVERSE)
    )
