"""Pre-tokenization of text into independently encoded pieces, with a cache to encode each distinct piece only once."""

import functools
import os
import re
import sys
from collections.abc import Callable, Collection, Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from topicsieve.llm.batches import unflatten_bytes, flatten_bytes

OTHER, LETTER, NUMBER, SPACE = range(4)

# Suffixes that byte-level BPE keeps together with a leading apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# Python's memory overhead per cache entry, excluding the payload.
_CACHE_ENTRY_BYTES = 120


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@functools.cache
def character_kinds() -> np.ndarray:
    """Classify every code point using the tokenizers library, whose Unicode version differs from Python's."""
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    all_chars = code_points.tobytes().decode("utf-32-le")
    char_classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for char_class, negated_pattern in (
        (LETTER, r"\P{L}+"),
        (NUMBER, r"\P{N}+"),
        (SPACE, r"\S+"),
    ):
        members = normalizers.Replace(Regex(negated_pattern), "").normalize_str(
            all_chars
        )
        char_classes[np.frombuffer(members.encode("utf-32-le"), "<u4")] = char_class
    return char_classes


class ByteLevelPreTokenizer:
    """Vectorized byte-level BPE pre-tokenizer for batches of texts.

    A pre-token is a special token, a contraction, or a run of characters of the same class. The last character of a
    whitespace run is split off, and joins the next run if it is a space. A pre-token boundary therefore depends on at
    most `reach` characters of context on either side.
    """

    def __init__(self, char_classes: np.ndarray, special_tokens: Collection[bytes]):
        self._kinds = char_classes
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self.reach = (
            max(map(len, special_tokens), default=0) + max(map(len, CONTRACTIONS)) + 2
        )

    def kinds(self, data: bytes) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        raw = np.frombuffer(data, np.uint8)
        char_classes = np.frombuffer(
            data.translate(self._kinds[:256].tobytes()), np.uint8
        ).copy()
        non_ascii = np.flatnonzero(raw >= 0x80)
        code_points = np.frombuffer(
            raw[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        char_classes[non_ascii] = self._kinds[code_points][
            np.cumsum(raw[non_ascii] >= 0xC0) - 1
        ]
        return char_classes

    def bounds(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        """Return the pre-token byte offsets for the UTF-8 texts stored in `data` at `offsets`."""
        raw = np.frombuffer(data + bytes(3), np.uint8)
        char_classes = self.kinds(data)
        special_spans = self._special_spans(data, offsets)
        is_boundary = np.zeros(len(raw), bool)
        is_boundary[offsets] = is_boundary[special_spans.ravel()] = True

        interior = slice(1, max(1, len(data)))
        is_start = is_boundary.copy()
        is_start[interior] |= char_classes[1:] != char_classes[:-1]
        last_space = np.flatnonzero(
            (char_classes[:-1] == SPACE)
            & (char_classes[1:] != SPACE)
            & ~is_boundary[interior]
        )
        is_start[last_space[raw[last_space] == ord(" ")] + 1] = False
        while (is_continuation_byte := raw[last_space] >> 6 == 0b10).any():
            last_space -= is_continuation_byte
        is_start[last_space] = True

        apostrophes = np.flatnonzero(is_start & (raw == ord("'")))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for step, byte in enumerate(suffix, 1):
                matches = matches[
                    (raw[matches + step] == byte) & ~is_boundary[matches + step]
                ]
            is_start[matches + 1] = False
            is_start[matches + 1 + len(suffix)] = True
        for start, end in special_spans:
            is_start[start + 1 : end] = False
        return np.flatnonzero(is_start)

    def _special_spans(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        spans = pairwise(offsets.tolist()) if self._special.search(data) else ()
        return np.array(
            [
                match.span()
                for span in spans
                for match in self._special.finditer(data, *span)
            ],
            np.int64,
        )


class PieceCache:
    """Per-worker cache of token ids by piece, limited to roughly `max_bytes` of memory.

    The cache must not reference the encoder that owns it. Python rarely collects such reference cycles, so every
    finished job would leak its vocabulary and cache in the workers.
    """

    def __init__(self, max_bytes: int):
        self._max_bytes = max_bytes
        self._known: dict[bytes, bytes] = {}
        self._size = 0

    def encode(
        self,
        data: bytes,
        bounds: np.ndarray,
        encode_misses: Callable[[list[bytes]], Iterable[tuple[bytes, bytes]]],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the pieces stored in `data` at `bounds`, returning flat token ids and per-piece offsets.

        `encode_misses` takes the distinct uncached pieces and yields each with its ids packed as uint32.
        """
        if self._size > self._max_bytes:
            self._known, self._size = {}, 0
        pieces = unflatten_bytes(data, bounds).dictionary_encode()
        distinct_pieces = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._known.get, distinct_pieces))
        misses = {
            distinct_pieces[index]: index
            for index, ids in enumerate(encoded)
            if ids is None
        }
        for piece, ids in encode_misses(list(misses)):
            encoded[misses[piece]] = self._known[piece] = ids
            self._size += _CACHE_ENTRY_BYTES + len(piece) + len(ids)
        ids, offsets = flatten_bytes(
            pa.array(encoded, pa.large_binary()).take(pieces.indices)
        )
        return np.frombuffer(ids, np.uint32), offsets >> 2
