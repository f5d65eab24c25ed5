"""Published tokenizers of two kinds, seen alike: as ways to cut the bytes of a space and a text into tokens."""

from __future__ import annotations

import json
import os
import re
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import chain, count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from factorlake.llm.arrays import sizes_to_offsets, concat_ranges, sums
from factorlake.llm.kernels import iter_slices
from factorlake.llm.texts import Texts, to_strings

DEFAULT_BYTE_LEVEL = "byte_bpe_50k.json"
DEFAULT_PIECES = "piece_bpe_32k.model"

# The bytes that a byte-level vocabulary writes as themselves; the others take the code points from 256 on, in order.
_PRINTABLE = frozenset([*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)])
# The bytes with which the UTF-8 of a white-space character can begin.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
_SPACE_MARK = "▁"
# The libraries make several objects per token, so they are given this many bytes at a time.
_BYTES_PER_CALL = 1 << 14
_BYTES_PER_SLICE = 1 << 18
_WORDS_PER_LINE = 64
_REMEMBERED_BYTES = 8 << 20


def _word_start_mask(data: np.ndarray, by_words: bool) -> np.ndarray:
    """For each offset, whether it is that of a lone space before a word, at which tokens ``by_words`` must begin."""
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-2] = (
        by_words
        & (data[:-2] != ord(" "))
        & (data[1:-1] == ord(" "))
        & ~_IS_WHITESPACE_LEAD_BYTE[data[2:]]
    )
    return starts


class Tokens(NamedTuple):
    """Text ``i`` has the tokens ``ids[offsets[i]:offsets[i + 1]]``."""

    ids: np.ndarray
    offsets: np.ndarray

    def followed_by(self, more: Tokens) -> Tokens:
        return Tokens(
            np.append(self.ids, more.ids),
            np.append(self.offsets, len(self.ids) + more.offsets[1:]),
        )


class ByteTokenizer(ABC):
    """A tokenizer that travels as the content of its file, and is opened in the worker that first uses it.

    Attributes:
        spellings: The bytes of each token id.
        sizes: Their lengths.
        by_words: Whether no token reaches from one word into the space before the next, so that the tokens of a text
            are those of its words.
    """

    def __init__(self, spellings: Sequence[bytes], by_words: bool) -> None:
        self.spellings = pa.array(spellings, pa.large_binary())
        self.sizes = pc.binary_length(self.spellings).to_numpy()
        self.by_words = by_words

    @abstractmethod
    def _ids(self, texts: list[str]) -> list[list[int]]:
        """The ids of texts that begin with a space and hold more than that."""

    def _encode_each(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        encoded = self._ids(to_strings(texts))
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        counts = np.fromiter(map(len, encoded), np.int64)
        spelled = Texts.of(self.spellings.take(ids))
        joined = Texts(
            spelled.data, spelled.offsets[sizes_to_offsets(counts)]
        ).to_arrow()
        return ids, counts, pc.equal(joined, texts).to_numpy(zero_copy_only=False)

    def _encode_in_lines(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same from fewer and longer strings, which halves the libraries' time."""
        data, offsets = Texts.of(words)
        opens_line = ~_word_start_mask(data, self.by_words)[offsets] | (
            np.arange(len(offsets)) % _WORDS_PER_LINE == 0
        )
        ids, _, faithful = self._encode_each(
            Texts(data, offsets[opens_line]).to_arrow()
        )
        if not faithful.all():
            return self._encode_each(words)
        return (
            ids,
            np.diff(np.searchsorted(sizes_to_offsets(self.sizes[ids]), offsets)),
            np.ones(len(words), bool),
        )

    def encode(self, words: pa.Array) -> tuple[Tokens, np.ndarray]:
        """The tokens of such texts, and for each text whether its tokens spell exactly its bytes."""
        parts = [
            self._encode_in_lines(words[rows])
            for rows in iter_slices(words, _BYTES_PER_CALL)
        ]
        ids, counts, faithful = map(
            np.concatenate, zip(*parts or [self._encode_each(words)])
        )
        return Tokens(ids, sizes_to_offsets(counts)), faithful


def _resolve_tokenizer_path(path: str | None, default: str) -> Path:
    return Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default)


class ByteLevelTokenizer(ByteTokenizer):
    """A byte-level vocabulary in a file of the ``tokenizers`` library; by default one in ``$TOKENIZER_DIR``."""

    def __init__(self, path: str | None = None) -> None:
        self._definition = _resolve_tokenizer_path(path, DEFAULT_BYTE_LEVEL).read_text(
            encoding="utf-8"
        )
        parts = json.loads(self._definition)
        spare = count(256)
        byte_of = {
            byte if byte in _PRINTABLE else next(spare): byte for byte in range(256)
        }
        spellings = {
            token["id"]: token["content"].encode() for token in parts["added_tokens"]
        }
        for entry, number in parts["model"]["vocab"].items():
            spellings[number] = entry.translate(byte_of).encode("latin-1", "replace")
        split = parts["pre_tokenizer"] or {}
        by_words = (
            parts["normalizer"] is None
            and split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
        )
        super().__init__(
            [spellings.get(number, b"") for number in range(max(spellings) + 1)],
            by_words,
        )

    @cached_property
    def _model(self) -> tokenizers.Tokenizer:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        model = tokenizers.Tokenizer.from_str(self._definition)
        model.encode_special_tokens = True
        model.no_truncation()
        model.no_padding()
        return model

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._model.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


class PieceTokenizer(ByteTokenizer):
    """A SentencePiece model that puts a space before every text; by default one in ``$TOKENIZER_DIR``."""

    def __init__(self, path: str | None = None) -> None:
        self._model = sentencepiece.SentencePieceProcessor(
            model_proto=_resolve_tokenizer_path(path, DEFAULT_PIECES).read_bytes()
        )
        pieces = self._model.id_to_piece(list(range(self._model.get_piece_size())))
        spellings = [
            (
                bytes.fromhex(piece[3:5])
                if self._model.is_byte(number)
                else piece.replace(_SPACE_MARK, " ").encode()
            )
            for number, piece in enumerate(pieces)
        ]
        super().__init__(
            spellings, not any(re.search(b"[^ ] ", spelling) for spelling in spellings)
        )

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode([text[1:] for text in texts], num_threads=1)


def _words(texts: Texts, cut: bool) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words, each with the space before it, of the texts after a space; and where each text's words begin.

    An empty text has no words. Unless texts may be ``cut``, each of the others is one word.
    """
    filled = texts.sizes > 0
    data = np.insert(texts.data, texts.offsets[:-1][filled], ord(" "))
    offsets = sizes_to_offsets(texts.sizes + filled)
    begins = _word_start_mask(data, cut)
    begins[offsets] = True
    cuts = np.flatnonzero(begins)
    return Texts(data, cuts).to_arrow().dictionary_encode(), np.searchsorted(
        cuts, offsets
    )


class JointEncoder:
    """Encodes texts with several tokenizers, and remembers the tokens of the first words that it meets."""

    def __init__(self, cutters: Sequence[ByteTokenizer]) -> None:
        self._cutters = cutters
        self._words = pa.array([], pa.large_binary())
        self._tokens, faithful = zip(
            *(cutter.encode(self._words) for cutter in cutters)
        )
        self._faithful = faithful[0]

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, list[Tokens], np.ndarray]:
        """The place of each distinct word among tokens that include its own, and which places all spell faithfully."""
        places = (
            pc.index_in(words, self._words).fill_null(-1).to_numpy().astype(np.int64)
        )
        new = words.filter(places < 0)
        places[places < 0] = len(self._words) + np.arange(len(new))
        added, spelled = zip(*(cutter.encode(new) for cutter in self._cutters))
        tokens = [known.followed_by(more) for known, more in zip(self._tokens, added)]
        faithful = np.append(self._faithful, np.logical_and.reduce(spelled))
        if self._words.nbytes + new.nbytes <= _REMEMBERED_BYTES:
            self._words, self._tokens, self._faithful = (
                pa.concat_arrays([self._words, new]),
                tokens,
                faithful,
            )
        return places, tokens, faithful

    def encode(self, column: pa.Array) -> Iterator[tuple[slice, list[Tokens]]]:
        """Slice by slice, the tokens of a space and each text by each tokenizer.

        A text has no tokens if it is null or empty, or if any of the tokenizers does not spell exactly its bytes.
        """
        words, offsets = _words(
            Texts.of(column), all(cutter.by_words for cutter in self._cutters)
        )
        places, vocabularies, faithful = self._look_up(words.dictionary)
        numbers, counts = places[words.indices.to_numpy()], np.diff(offsets)
        intact = sums(~faithful[numbers], offsets) == 0
        numbers, offsets = numbers[np.repeat(intact, counts)], sizes_to_offsets(
            counts * intact
        )

        def spelled_out(known: Tokens, bounds: np.ndarray) -> Tokens:
            starts = known.offsets[own := numbers[bounds[0] : bounds[-1]]]
            sizes = known.offsets[own + 1] - starts
            return Tokens(
                known.ids[concat_ranges(starts, sizes)],
                sizes_to_offsets(sizes)[bounds - bounds[0]],
            )

        for rows in iter_slices(column, _BYTES_PER_SLICE):
            yield rows, [
                spelled_out(known, offsets[rows.start : rows.stop + 1])
                for known in vocabularies
            ]
