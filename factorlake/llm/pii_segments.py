"""Tokenization and feature extraction for scoring single-line segments of up to ``MAX_TOKENS`` tokens.

*Opening* features cover a segment's first token and left context, *closing* features its last token and right context,
and *whole-segment* features all of its tokens.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from factorlake.llm.arrays import hash_pair, sizes_to_offsets, reduce_sliding_windows
from factorlake.llm.pii_patterns import is_ip_address
from factorlake.llm.texts import hash_strings

MAX_TOKENS = 10

# Common given names in several languages.
GIVEN_NAMES = (
    "Adam Ahmed Aisha Alejandro Alex Alexander Ali Alice Amanda Amy Ana Andrea Andreas Andrew Angela Ann Anna Anne "
    "Anthony Antonio Barbara Ben Betty Bob Brian Camille Carlos Carmen Carol Catherine Charles Charlotte Chris "
    "Christine Christopher Claire Claudia Daniel David Deborah Diego Dmitri Donald Edward Elena Elizabeth Emily Emma "
    "Eric Eva Fatima Francisco Frank Gary George Giovanni Giulia Hannah Hans Harry Hassan Helen Henry Hiroshi Isabel "
    "Ivan Jack Jacob Jacques James Jan Jane Jason Javier Jean Jennifer Jessica Joe John Jorge José Joseph Juan Julia "
    "Julie Jürgen Karen Karl Kate Kenneth Kevin Klaus Laura Linda Lisa Louis Lucas Lucy Luis Manuel Marco Margaret "
    "Maria Marie Mark Marta Martin Mary Matthew Mei Michael Michelle Miguel Mike Mohammed Monika Nancy Natalia Nicolas "
    "Nicole Olga Oliver Olivia Omar Pablo Patricia Patrick Paul Pedro Peter Philippe Pierre Priya Rachel Rahul Raj "
    "Rebecca Richard Robert Rosa Ryan Sabine Samuel Sandra Sara Sarah Scott Sofia Sophie Stefan Stephen Steven Susan "
    "Thomas Tom Ursula Wei William Wolfgang Yuki"
).split()
MONTHS = "January February March April May June July August September October November December".split()
STREETS = "Street St Avenue Ave Road Rd Lane Drive Boulevard Blvd Court Place Terrace Way Square Rue Calle".split()
STREET_ENDINGS = ("straße", "strasse", "gasse", "allee", "platz", "weg")

# Each token includes its leading whitespace, so the cumulative token lengths give the character offsets.
_TOKEN_RE = re.compile(
    r"[^\S\n]*+(?:(?:[0-9A-Fa-f]{1,4}::?){2,7}[0-9A-Fa-f]{1,4}|[^\W_]++(?:[._%+@/-]{1,2}[^\W_]++)*+|\n|\S)"
)
_ACCESS_KEY_RE = re.compile("AKIA[0-9A-Z]{16}")
_IBAN_RE = re.compile("[A-Z]{2}[0-9]{2}[A-Z]{0,4}[0-9]{10,30}")
_SECRET_KEY_RE = re.compile(r"(?:[A-Za-z]+[_-]){0,2}[A-Za-z0-9]+")
_CONTEXT_TOKENS = 3
_TEXT_SEPARATOR = "\n" * _CONTEXT_TOKENS


def _token_shapes(token: str) -> tuple[str, str]:
    """Return the token's fine and coarse shapes. Both collapse runs, but the fine shape keeps digit run lengths."""
    runs = re.findall(r"[0-9]+|[^\W0-9_]+|.", token, re.DOTALL)
    # Tokens in these categories vary too much for a run-based shape to be useful.
    categories = {
        "mailbox": "." in token[1:].partition("@")[2],
        "four bytes": is_ip_address(token),
        "colons": token.count(":") >= 3 or "::" in token,
        "access key": _ACCESS_KEY_RE.fullmatch(token),
        "account": _IBAN_RE.fullmatch(token),
        "key": len(token) >= 16
        and sum(run.isdigit() for run in runs) >= 2
        and _SECRET_KEY_RE.fullmatch(token),
    }
    if category := next(filter(categories.get, categories), None):
        return category, category
    collapsed = [
        ("A" if run[0].isupper() else "a") if run.isalpha() else run for run in runs
    ]
    fine = [f"{len(run)}d" if run.isdigit() else run for run in collapsed]
    return "0" * token.startswith("0") + "".join(fine), "".join(
        "d" if run.isdigit() else run for run in collapsed
    )


def _luhn_sums(token: str) -> tuple[int, int, int]:
    """Return the token's digit count and its Luhn sums when followed by an even and by an odd number of digits."""
    digits = [
        int(character) for character in reversed(token) if "0" <= character <= "9"
    ]
    sums = (
        sum(
            sum(divmod(digit << (i + parity) % 2, 10)) for i, digit in enumerate(digits)
        )
        for parity in (0, 1)
    )
    return len(digits), *sums


def _word_shapes(words: pa.Array) -> np.ndarray:
    """Return the hashed word shapes of alphabetic tokens."""
    is_capitalized = pc.utf8_is_upper(pc.utf8_slice_codeunits(words, 0, 1))
    masks = {
        "given name": pc.is_in(words, pa.array(GIVEN_NAMES)),
        "month": pc.is_in(words, pa.array([*MONTHS, *(month[:3] for month in MONTHS)])),
        "street": pc.is_in(words, pa.array(STREETS)),
        "named street": pc.and_(
            is_capitalized,
            reduce(pc.or_, (pc.ends_with(words, suffix) for suffix in STREET_ENDINGS)),
        ),
        "AA": pc.utf8_is_upper(words),
        "A": is_capitalized,
    }
    shape_ids = np.select(
        [mask.to_numpy(zero_copy_only=False) for mask in masks.values()],
        range(len(masks)),
        len(masks),
    )
    return hash_strings(pa.array([*masks, "a"]))[shape_ids]


def _hash_features(
    namespace: int, features: Sequence[tuple[np.ndarray, ...]]
) -> np.ndarray:
    """Return a matrix with one column of hashes per feature."""
    hashes = [
        reduce(
            hash_pair,
            (part.astype(np.uint64) for part in parts),
            np.full(len(parts[0]), namespace + 8 * i, "u8"),
        )
        for i, parts in enumerate(features)
    ]
    return np.column_stack(hashes)


class Tokens:
    """The tokens of a batch of texts, concatenated into one sequence with newline padding around each text."""

    def __init__(self, texts: Sequence[str]) -> None:
        encoded = pa.array(
            _TOKEN_RE.findall(_TEXT_SEPARATOR.join(["", *texts, ""])), pa.large_string()
        ).dictionary_encode()
        vocabulary = [
            token.lstrip() or "\n"
            for token in encoded.dictionary.to_numpy(zero_copy_only=False)
        ]
        ids = encoded.indices.to_numpy().astype(np.intp)
        words = pa.array(vocabulary, pa.string())
        raw_lengths, lengths = (
            pc.utf8_length(column).to_numpy()[ids]
            for column in (encoded.dictionary, words)
        )
        text_offsets = sizes_to_offsets(
            np.array([len(text) + _CONTEXT_TOKENS for text in texts], np.int64)
        )
        self.row = (
            np.searchsorted(text_offsets, token_ends := np.cumsum(raw_lengths)) - 1
        )
        self.end = token_ends - text_offsets[self.row] - _CONTEXT_TOKENS
        self.start = self.end - lengths
        self._glued = (raw_lengths == lengths).astype(np.uint64)

        is_word = pc.and_not(
            pc.utf8_is_alpha(words), pc.starts_with(words, "AKIA")
        ).to_numpy(zero_copy_only=False)
        non_words = [vocabulary[i] for i in np.flatnonzero(~is_word)]
        shapes = np.tile(_word_shapes(words), (2, 1))
        digit_stats = np.zeros((3, len(words)), np.int64)
        shapes[:, ~is_word] = [
            hash_strings(pa.array(shape))
            for shape in zip(*map(_token_shapes, non_words))
        ]
        digit_stats[:, ~is_word] = np.transpose(
            [_luhn_sums(token) for token in non_words]
        )
        self._word, (self._fine, self._coarse) = hash_strings(pc.utf8_lower(words))[
            ids
        ], shapes.take(ids, 1)
        self._plain, (self._digits, *self._luhn) = is_word[ids], digit_stats.take(
            ids, 1
        )
        self._breaks_before = sizes_to_offsets(self._word == self._word[0])

    def __len__(self) -> int:
        return len(self.row)

    def openings(self, first: np.ndarray) -> np.ndarray:
        """Return the hashed opening features of segments starting at the given token indices."""
        word, coarse = self._word, self._coarse
        left_context = [
            word[first - distance] for distance in range(1, _CONTEXT_TOKENS + 1)
        ]
        features = [
            (np.zeros_like(first),),
            (coarse[first],),
            (word[first] * self._plain[first],),
            (coarse[first - 1], self._glued[first], coarse[first]),
            (coarse[first], coarse.take(first + 1, mode="clip")),
            *((cue, coarse[first]) for cue in left_context[:2]),
        ]
        # Also include the left context as position-independent (bag-of-words) features.
        return np.column_stack(
            (
                _hash_features(1, features),
                *(_hash_features(2, [(cue,)]) for cue in left_context),
            )
        )

    def closings(self, last: np.ndarray) -> np.ndarray:
        """Return the hashed closing features of segments ending at the given token indices."""
        word = self._word
        coarse = self._coarse
        next_idx = np.minimum(last + 1, len(self) - 2)
        features = [
            (word[last] * (self._digits[last] == 0),),
            (coarse[last - 1], coarse[last]),
            (coarse[last], self._glued[next_idx], coarse[next_idx]),
            (
                coarse[last],
                np.where(self._plain[next_idx], word[next_idx], word[next_idx + 1]),
            ),
        ]
        return _hash_features(3, features)

    def patterns(self, indices: np.ndarray) -> np.ndarray:
        """Hash all inputs to the whole-segment features over each sliding window of ``MAX_TOKENS`` tokens."""
        inputs = (
            self._fine,
            self._coarse,
            self._glued,
            self._plain,
            self._digits,
            *self._luhn,
        )
        return reduce_sliding_windows(
            _hash_features(5, [tuple(values[indices] for values in inputs)])[:, 0],
            MAX_TOKENS,
            hash_pair,
        )

    def segments(
        self, first: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Yield ``(starts, length, whole-segment feature hashes)`` per length, skipping segments with a line break."""
        fine = coarse = np.zeros(len(first), np.uint64)
        n_digits = n_words = luhn_even = luhn_odd = np.zeros(len(first), np.int64)
        for length in range(1, MAX_TOKENS + 1):
            is_single_line = (
                self._breaks_before[first + length] == self._breaks_before[first]
            )
            state = (first, fine, coarse, n_digits, n_words, luhn_even, luhn_odd)
            first, fine, coarse, n_digits, n_words, luhn_even, luhn_odd = (
                values[is_single_line] for values in state
            )
            last = first + length - 1
            no_space = self._glued[last] * (length > 1)
            flips_parity = self._digits[last] % 2 == 1
            fine = hash_pair(fine, self._fine[last] + no_space)
            coarse = hash_pair(coarse, self._coarse[last] + no_space)
            n_digits = n_digits + self._digits[last]
            n_words = n_words + self._plain[last]
            luhn_even, luhn_odd = (
                np.where(flips_parity, luhn_odd, luhn_even) + self._luhn[0][last],
                np.where(flips_parity, luhn_even, luhn_odd) + self._luhn[1][last],
            )
            n_digits_capped = np.minimum(n_digits, 24)
            features = [
                (fine,),
                (coarse,),
                (n_digits_capped, np.minimum(n_words, 2)),
                (n_words, np.full(len(first), length)),
                (
                    (n_digits_capped >= 13) & (n_digits_capped <= 19),
                    luhn_even % 10 == 0,
                    n_words > 0,
                ),
                (self._coarse[first], self._coarse[last]),
            ]
            yield first, length, _hash_features(4, features)
