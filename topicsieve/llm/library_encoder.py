"""Encoding batches of texts with the tokenizers library."""

import json
import os
import re
from collections.abc import Iterator, Sequence
from itertools import batched, pairwise

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

from topicsieve.llm.batches import sizes_to_offsets
from topicsieve.llm.pieces import PieceCache

# The normalizers and pre-tokenizers of lower-casing BPE with word ends. Under them, words do not affect each other,
# and a run of a-z reaches the model as it is.
_WORD_LEVEL_STEPS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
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
)
# Special tokens of this form are never cut or altered below.
_SPECIAL_TOKEN_PATTERN = re.compile(r"<\|[a-z]+\|>")

_OTHER, _SPACE, _DIGIT, _SYMBOL, _CAPITAL, _SMALL = range(6)
_CHAR_CLASS_PATTERNS = {
    _SPACE: rb"\s",
    _DIGIT: rb"\d",
    _CAPITAL: b"[A-Z]",
    _SMALL: b"[a-z]",
    _SYMBOL: b"(?!['|])[!-~]",
}
_CHAR_CLASS_TABLE = bytes(
    next(
        (
            kind
            for kind, pattern in _CHAR_CLASS_PATTERNS.items()
            if re.match(pattern, bytes([byte]))
        ),
        _OTHER,
    )
    for byte in range(256)
)
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_PIECES_PER_CALL = 256
_CACHE_BYTES = 96 * 1024 * 1024


class LibraryEncoder:
    """Any tokenizer of the library, without added special tokens, truncation and padding.

    If its settings show that it encodes each word on its own, it is given every distinct word once, which is several
    times faster than giving it the texts and yields the same ids.
    """

    def __init__(self, tokenizer_path: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        settings = json.loads(self._tokenizer.to_str())
        self._memo = None
        if _encodes_words_independently(settings):
            self._memo = PieceCache(_CACHE_BYTES)
            self._model_only = Tokenizer(self._tokenizer.model)
            self._model_only.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
            ids = self._tokenizer.get_vocab()
            suffix = settings["model"]["end_of_word_suffix"]
            self._ends_word = np.zeros(max(ids.values()) + 1, bool)
            self._ends_word[
                [token for name, token in ids.items() if name.endswith(suffix)]
            ] = True

    def encode(self, data: bytes, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the UTF-8 texts that lie in `data` at `offsets`, and the offsets of the texts among those ids."""
        if self._memo is None:
            encoded = _encode(
                self._tokenizer,
                [data[start:end] for start, end in pairwise(offsets.tolist())],
            )
            return np.concatenate(encoded), sizes_to_offsets(list(map(len, encoded)))
        data, bounds = _split_into_words(data, offsets)
        ids, piece_offsets = self._memo.encode(data, bounds, self._encode_pieces)
        return ids, piece_offsets[np.searchsorted(bounds, offsets)]

    def _encode_pieces(self, pieces: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Encode runs of a-z many in one text. Each has a word end, and those part the ids again."""
        words, others = [], []
        for piece in pieces:
            (words if piece.islower() and piece.lstrip().isalpha() else others).append(
                piece
            )
        for group in batched(words, _PIECES_PER_CALL):
            [ids] = _encode(self._model_only, [b" ".join(group)])
            ends, packed = 4 * (np.flatnonzero(self._ends_word[ids]) + 1), ids.tobytes()
            yield from zip(
                group,
                [packed[start:end] for start, end in pairwise([0, *ends.tolist()])],
                strict=True,
            )
        for group in batched(others, _PIECES_PER_CALL):
            yield from zip(
                group, map(np.ndarray.tobytes, _encode(self._tokenizer, group))
            )


def _encode(tokenizer: Tokenizer, texts: Sequence[bytes]) -> list[np.ndarray]:
    # A task has one core, so the library should not start a thread for each of the machine's.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encodings = tokenizer.encode_batch_fast(
        [text.decode() for text in texts], add_special_tokens=False
    )
    return [np.array(encoding.ids, np.uint32) for encoding in encodings]


def _split_into_words(data: bytes, offsets: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Cut before ASCII white space, around digits, and between letters and symbols, where a pre-token always ends.

    White space becomes a blank and a word's capital a small letter, as in the tokenizer, so that more pieces are equal.
    """
    kinds = np.frombuffer(data.translate(_CHAR_CLASS_TABLE), np.uint8)
    is_letter = kinds >= _CAPITAL
    is_symbol = kinds == _SYMBOL
    is_digit = kinds == _DIGIT
    starts = np.append((kinds == _SPACE) | is_digit, True)
    starts[1:-1] |= (
        is_letter[:-1] & is_symbol[1:] | is_symbol[:-1] & is_letter[1:] | is_digit[:-1]
    )
    starts[offsets] = True
    plainer = np.frombuffer(data.translate(_WHITESPACE_TO_SPACE), np.uint8).copy()
    plainer[1:-1][
        (kinds[:-2] == _SPACE) & (kinds[1:-1] == _CAPITAL) & is_letter[2:]
    ] += ord("a") - ord("A")
    return plainer.tobytes(), np.flatnonzero(starts)


def _encodes_words_independently(settings: dict) -> bool:
    normalizer = settings["normalizer"] or {}
    splitter = settings["pre_tokenizer"] or {}
    model = settings["model"]
    steps = (*normalizer.get("normalizers", ()), *splitter.get("pretokenizers", ()))
    special_tokens_stay_whole = all(
        _SPECIAL_TOKEN_PATTERN.fullmatch(token["content"])
        and not (token["normalized"] or token["single_word"])
        for token in settings["added_tokens"]
    )
    has_word_ends = bool(model.get("end_of_word_suffix"))
    return (
        steps == _WORD_LEVEL_STEPS
        and special_tokens_stay_whole
        and has_word_ends
        and not model.get("dropout")
    )
