"""Normalize texts into templates by replacing quantities, names and units with typed placeholders."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from factorlake.llm.arrays import (
    hash_pair,
    sizes_to_offsets,
    mix_hash64,
    reduce_sliding_windows,
)
from factorlake.llm.texts import Texts, Words, hash_strings, to_strings

WORD, NUMBER, UNIT, NAME = range(4)
# Token types masked by each template variant. The second treats names as plain words, so it is case-insensitive.
READINGS = ((NUMBER, UNIT, NAME), (NUMBER, UNIT))
LITERAL = ()
# A quantity's value stores the unit hash in these bits and the number hash in the remaining bits.
UNIT_MASK = (1 << 24) - 1

# English numerals.
_NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen "
    "eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen"
).split()
# Units of length, mass, volume, time and currency. Regular units form their plural with "s".
_REGULAR_UNITS = (
    "millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile milligram gram kilogram "
    "ounce pound ton tonne milliliter liter millilitre litre gallon pint quart cup second minute hour day week month "
    "year cent dollar euro rupee peso degree"
).split()
_OTHER_UNITS = "inch inches foot feet yen percent mm cm m km ft mi mg g kg oz lb lbs ml sec min hr hrs mph kph".split()
_UNITS = [*_REGULAR_UNITS, *(unit + "s" for unit in _REGULAR_UNITS), *_OTHER_UNITS]
# Symbols that are treated as units when adjacent to a number.
_UNIT_SYMBOLS = {
    "$": "dollar",
    "€": "euro",
    "£": "pound",
    "¥": "yen",
    "%": "percent",
    "°": "degree",
}
# Words that are capitalized because they start a sentence, not because they are names.
_SENTENCE_STARTERS = (
    "a an the this that these those there he she it they we you i his her their each every all some if when while "
    "after before then how what which who why where is are was were do does did in on at of for from to with by and "
    "but or as find compute calculate solve given suppose let"
).split()
# Code point ranges: Latin-1 symbols, general punctuation and symbols, and CJK and full-width punctuation.
_SEPARATOR_RANGES = [(0x80, 0xBF), (0x2000, 0x303F), (0xFF00, 0xFF0F), (0xFF1A, 0xFF20)]
# Scripts written without spaces between words: Thai through Burmese, Khmer, kana and Han.
_UNSPACED_SCRIPT_RANGES = [
    (0x0E00, 0x109F),
    (0x1780, 0x17FF),
    (0x3040, 0x9FFF),
    (0xF900, 0xFAFF),
    (0x20000, 0x3FFFF),
]


def _in_ranges(code_points: np.ndarray, ranges: list[tuple[int, int]]) -> np.ndarray:
    return np.logical_or.reduce(
        [(code_points >= low) & (code_points <= high) for low, high in ranges]
    )


def _tokens(texts: Texts) -> Words:
    """Split into alphanumeric runs, keeping "." and "," inside numbers. Unspaced scripts are split per character."""
    data = texts.data
    is_digit = (data >= ord("0")) & (data <= ord("9"))
    lowercase = data | 0x20
    token_mask = (
        is_digit | ((lowercase >= ord("a")) & (lowercase <= ord("z"))) | (data >= 0x80)
    )
    token_mask[1:-1] |= (
        ((data[1:-1] == ord(".")) | (data[1:-1] == ord(",")))
        & is_digit[:-2]
        & is_digit[2:]
    )

    lead_idx = np.flatnonzero(data >= 0xC0)
    sizes = 2 + (data[lead_idx] >= 0xE0) + (data[lead_idx] >= 0xF0).astype(np.int64)
    code_points = data[lead_idx] & 0x7F >> sizes
    for i in (1, 2, 3):
        code_points = np.where(
            i < sizes,
            code_points << 6 | data.take(lead_idx + i, mode="clip") & 0x3F,
            code_points,
        )
    is_separator = _in_ranges(code_points, _SEPARATOR_RANGES)
    is_unspaced = _in_ranges(code_points, _UNSPACED_SCRIPT_RANGES)
    for i in range(3):
        token_mask.put(lead_idx[is_separator & (i < sizes)] + i, False, mode="clip")
    return texts.split(
        token_mask,
        np.minimum(
            np.concatenate((lead_idx[is_unspaced], (lead_idx + sizes)[is_unspaced])),
            len(data),
        ),
    )


def _as_strings(vocabulary: pa.Array) -> pa.Array:
    try:
        return vocabulary.cast(pa.large_string())
    except pa.ArrowInvalid:
        return pa.array(to_strings(vocabulary), pa.large_string())


def _classify(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash value and type of each distinct token."""
    strings = _as_strings(vocabulary)
    # Uppercasing expands a sharp s to two letters, so both spellings must compare equal.
    lower = pc.replace_substring(pc.utf8_lower(strings), "ß", "ss")

    def is_in(words: list[str]) -> pa.Array:
        return pc.is_in(lower, pa.array(words, pa.large_string()))

    type_masks = {
        NUMBER: pc.or_(
            pc.ascii_is_decimal(pc.utf8_slice_codeunits(lower, 0, 1)),
            is_in(_NUMBER_WORDS),
        ),
        UNIT: is_in(_UNITS),
        NAME: pc.and_not(pc.utf8_is_title(strings), is_in(_SENTENCE_STARTERS)),
    }
    types = np.select(
        [mask.to_numpy(zero_copy_only=False) for mask in type_masks.values()],
        list(type_masks),
        WORD,
    )
    values = hash_strings(lower)
    values[types == NUMBER] &= ~np.uint64(UNIT_MASK)
    values[types == UNIT] = (
        hash_strings(pc.utf8_rtrim(lower.filter(types == UNIT), "s")) & UNIT_MASK
    )
    return values, types.astype(np.int8)


def _get_symbol_units(
    texts: Texts, tokens: Words, number_idx: np.ndarray
) -> np.ndarray:
    """Return the unit hash of the symbol adjacent to each number token in the same text, or 0 if there is none."""
    units = np.zeros(len(number_idx), np.uint64)
    text_idx = np.searchsorted(tokens.offsets, number_idx, "right") - 1
    for symbol, unit in zip(
        _UNIT_SYMBOLS, hash_strings(pa.array(_UNIT_SYMBOLS.values())) & UNIT_MASK
    ):
        symbol_bytes = np.frombuffer(symbol.encode(), np.uint8)
        for starts in (
            tokens.starts[number_idx] - len(symbol_bytes),
            tokens.ends[number_idx],
        ):
            in_text = (starts >= texts.offsets[text_idx]) & (
                starts + len(symbol_bytes) <= texts.offsets[text_idx + 1]
            )
            matches = (
                texts.data.take(
                    starts[:, None] + np.arange(len(symbol_bytes)), mode="clip"
                )
                == symbol_bytes
            )
            units[in_text & matches.all(axis=1)] = unit
    return units


class Templates(NamedTuple):
    """The case-insensitive hash and the type of each token in a batch of texts.

    A number and its unit are merged into one token, regardless of notation: ``$25`` equals ``25 dollars``.
    """

    values: np.ndarray
    types: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Templates:
        texts = Texts.of(column)
        tokens = _tokens(texts)
        values, types = (lookup[tokens.ids] for lookup in _classify(tokens.vocabulary))
        number_idx = np.flatnonzero(types == NUMBER)
        is_merged = np.zeros(len(types) + 1, bool)
        is_merged[1:-1] = (types[:-1] == NUMBER) & (types[1:] == UNIT)
        is_merged[tokens.offsets] = False
        named_units = values.take(number_idx + 1, mode="clip")
        values[number_idx] |= np.where(
            is_merged[number_idx + 1],
            named_units,
            _get_symbol_units(texts, tokens, number_idx),
        )
        keep_mask = ~is_merged[:-1]
        return cls(
            values[keep_mask],
            types[keep_mask],
            sizes_to_offsets(keep_mask)[tokens.offsets],
        )

    def window_keys(self, width: int, masked_types: tuple[int, ...]) -> np.ndarray:
        """Hash each sliding window of ``width`` tokens. The caller must skip windows that cross text boundaries.

        A window that is mostly placeholders would match too broadly, so its literal values are hashed instead.
        """
        literal_keys = reduce_sliding_windows(self.values, width, hash_pair)
        is_masked = np.isin(self.types, masked_types)
        masked_cumsum = sizes_to_offsets(is_masked)
        placeholders = mix_hash64(np.arange(NAME + 1, dtype=np.uint64))[self.types]
        template_keys = reduce_sliding_windows(
            np.where(is_masked, placeholders, self.values), width, hash_pair
        )
        return np.where(
            8 * (masked_cumsum[width:] - masked_cumsum[:-width]) <= 5 * width,
            template_keys,
            literal_keys,
        )
