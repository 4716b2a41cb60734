"""Byte-level BPE encoding and decoding. The encoder uses dynamic programming over prefixes.

Removing the last token from a BPE encoding leaves the encoding of the remaining prefix. So every prefix has exactly one
last token: the only token that ends there and is compatible with the preceding token, meaning that encoding their
concatenated bytes yields the same two tokens. An automaton with suffix links lists the tokens that end at each byte,
the compatibility check selects one, and backtracking by token length recovers the encoding. Runtime is linear in the
text length, regardless of word length. See Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023).
"""

import functools
import json
from array import array
from collections.abc import Iterable, Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from topicsieve.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    flatten_lists,
    select_id_and_text,
    build_token_ids_array,
    token_ids_type,
    share,
    slice_batches,
)
from topicsieve.llm.pieces import ByteLevelPreTokenizer, PieceCache, character_kinds

# Vocabulary files map these bytes to the same code points, and all other bytes to U+0100 and up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_NO_TOKEN = -1
_MAX_CACHED_PAIRS = 300_000
_CACHE_BYTES = 48 * 1024 * 1024


def encode(
    docs: DataFrame, tokenizer_path: str, packed: bool = False, and_decode: bool = False
) -> DataFrame:
    """Tokenize each row's full `text` into `doc_id`, `n_tokens` and `token_ids`, exactly matching `tokenizers`.

    The ids are an array, or little-endian uint32 bytes if `packed`. Special tokens are not added, but any that appear
    literally in the text map to their ids. Null or empty text has no ids. Each input row produces one output row,
    including duplicates and rows with a null `doc_id`. Other columns are ignored. No shuffle is required.

    `and_decode` adds the `text` column from `decode` in the same pass, avoiding a second Python process per task.
    """
    vocab_bc = share(docs.sparkSession, load_vocabulary(tokenizer_path))

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_to_bytes = vocab_bc.value.spellings()
        for batch in slice_batches(batches, "text"):
            ids, offsets = vocab_bc.value.encode(*flatten_bytes(batch["text"]))
            token_ids = build_token_ids_array(ids, offsets, packed)
            encoded = pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "token_ids": token_ids,
                }
            )
            yield (
                encoded.append_column("text", _decode_token_ids(token_ids, id_to_bytes))
                if and_decode
                else encoded
            )

    schema = f"doc_id bigint, n_tokens bigint, token_ids {token_ids_type(packed)}"
    return select_id_and_text(docs).mapInArrow(
        encode_batches, f"{schema}, text string" if and_decode else schema
    )


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode `token_ids`, packed or not, adding or replacing the `text` column. Special tokens are kept in the output.

    A null value decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    id_to_bytes_bc = encoded.sparkSession.sparkContext.broadcast(
        load_vocabulary(tokenizer_path).spellings()
    )

    @arrow_udf("string")
    def decode_udf(token_ids: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"ids": token_ids})], "ids")
        return pa.concat_arrays(
            [_decode_token_ids(batch["ids"], id_to_bytes_bc.value) for batch in batches]
        )

    return encoded.withColumn("text", decode_udf("token_ids"))


def _decode_token_ids(token_ids: pa.Array, id_to_bytes: pa.Array) -> pa.Array:
    if pa.types.is_list(token_ids.type):
        ids, offsets = flatten_lists(token_ids)
        ids = ids.fill_null(_NO_TOKEN).to_numpy()
    else:
        ids, offsets = flatten_bytes(token_ids)
        ids = np.frombuffer(ids, "<u4")
        offsets = offsets // 4
    unknown_id = len(id_to_bytes) - 1
    data, token_offsets = flatten_bytes(
        id_to_bytes.take(np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id))
    )
    texts = unflatten_bytes(data, token_offsets[offsets])
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([text.decode(errors="replace") for text in texts.to_pylist()])


class Vocabulary:
    """Byte-level BPE tokens and merge rules. `merges` holds (left, right, merged) token ids in rank order."""

    def __init__(
        self,
        tokens: Mapping[int, bytes],
        merges: Sequence[tuple[int, int, int]],
        special_ids: Mapping[bytes, int],
        splitter: ByteLevelPreTokenizer,
    ):
        self.splitter = splitter
        self._memo = PieceCache(_CACHE_BYTES)
        self._special_ids = dict(special_ids)
        id_to_bytes = {
            **tokens,
            **{token: token_bytes for token_bytes, token in special_ids.items()},
        }
        self._spellings = [
            id_to_bytes.get(token, b"") for token in range(max(id_to_bytes) + 1)
        ]
        self._lengths = list(map(len, self._spellings))
        self._compatible: dict[int, bool] = {}

        self._rank_of_pair: dict[int, int] = {}
        self._origin = {
            token: (-1, token, token)
            for token, token_bytes in tokens.items()
            if len(token_bytes) == 1
        }
        if len(self._origin) != 256:
            raise ValueError("a byte-level vocabulary must have a token for every byte")
        reachable = set(self._origin)
        for rank, (left, right, merged) in enumerate(merges):
            if (
                merged in self._origin
                or left not in self._origin
                or right not in self._origin
            ):
                raise ValueError(
                    f"merge {rank} must make a new token out of two earlier ones"
                )
            # A token is unreachable if an earlier merge applies across the boundary between its halves.
            if (
                left in reachable
                and right in reachable
                and self._stay_apart(left, right)
            ):
                reachable.add(merged)
            self._rank_of_pair[left << 32 | right] = rank
            self._origin[merged] = (rank, left, right)
        self._automaton = _SuffixAutomaton(
            {tokens[token]: token for token in reachable}
        )

    def spellings(self) -> pa.Array:
        """Return each token's bytes indexed by id, followed by an empty sentinel for unknown ids."""
        return pa.array([*self._spellings, b""], pa.large_binary())

    def encode(self, data: bytes, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode the UTF-8 texts at `offsets` in `data`. Returns the flat token ids and each text's offset in them."""
        bounds = self.splitter.bounds(data, offsets)
        ids, piece_offsets = self.encode_pretokens(data, bounds)
        return ids, piece_offsets[np.searchsorted(bounds, offsets)]

    def encode_pretokens(
        self, data: bytes, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the pre-tokens at `bounds` in `data`. Returns the flat token ids and each pre-token's offset."""
        return self._memo.encode(data, bounds, self._encode_pieces)

    def _stay_apart(self, left: int, right: int) -> bool:
        """Undo the merges at two tokens' boundary, latest first, and check that no merge across it takes priority."""
        rank_limit = len(self._spellings)
        while self._rank_of_pair.get(left << 32 | right, rank_limit) >= rank_limit:
            left_rank, _, left_suffix = self._origin[left]
            right_rank, right_prefix, _ = self._origin[right]
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                # When two occurrences of the same merge overlap, the leftmost takes priority.
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True
        return False

    def _encode_pieces(self, pieces: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Encode pre-tokens in sorted order, so each reuses the previous one's DP table for their common prefix."""
        if len(self._compatible) > _MAX_CACHED_PAIRS:
            self._compatible = {}
        automaton = self._automaton
        lengths = self._lengths
        pair_cache = self._compatible
        transitions = automaton.moves
        links = automaton.links
        longest = automaton.longest
        shorter = automaton.shorter
        prev_piece = b""
        states = [0]
        last_tokens = [_NO_TOKEN]
        for piece in sorted(pieces):
            if piece in self._special_ids:
                yield piece, array("I", [self._special_ids[piece]]).tobytes()
                continue
            prefix_len = 0
            for prev_byte, curr_byte in zip(prev_piece, piece):
                if prev_byte != curr_byte:
                    break
                prefix_len += 1
            del states[prefix_len + 1 :], last_tokens[prefix_len + 1 :]
            prev_piece, state = piece, states[-1]

            for byte in piece[prefix_len:]:
                while (next_state := transitions.get(state << 8 | byte)) is None:
                    state = links[state]
                state, token = next_state, longest[next_state]
                while (prev_token := last_tokens[-lengths[token]]) != _NO_TOKEN:
                    if (
                        is_compatible := pair_cache.get(
                            pair := prev_token << 32 | token
                        )
                    ) is None:
                        is_compatible = pair_cache[pair] = self._stay_apart(
                            prev_token, token
                        )
                    if is_compatible:
                        break
                    token = shorter[token]
                states.append(state)
                last_tokens.append(token)

            ids, end = array("I"), len(piece)
            while end:
                ids.append(token := last_tokens[end])
                end -= lengths[token]
            ids.reverse()
            yield piece, ids.tobytes()


class _SuffixAutomaton:
    """Aho-Corasick automaton that finds the tokens ending at the current byte. Each state is a token prefix.

    `moves` maps a state and byte to the next state, and `links` maps a state to its longest proper suffix state.
    `longest` holds the longest token ending at each state, and `shorter` maps a token to the next shorter match.
    """

    def __init__(self, ids: Mapping[bytes, int]):
        prefixes = sorted(
            {token[:end] for token in ids for end in range(len(token) + 1)}, key=len
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        self.moves = {
            states[prefix[:-1]] << 8 | prefix[-1]: states[prefix]
            for prefix in prefixes[1:]
        }
        self.links = array("i", [0])
        self.longest = array("i", [_NO_TOKEN])
        self.shorter = array("i", [_NO_TOKEN]) * (max(ids.values()) + 1)
        for prefix in prefixes[1:]:
            suffix = prefix[1:]
            while suffix not in states:
                suffix = suffix[1:]
            suffix_token = self.longest[states[suffix]]
            self.links.append(states[suffix])
            self.longest.append(ids.get(prefix, suffix_token))
            if prefix in ids:
                self.shorter[ids[prefix]] = suffix_token


@functools.cache
def load_vocabulary(tokenizer_path: str) -> Vocabulary:
    """Load a local `tokenizers` JSON file. Raises ValueError unless it describes a plain byte-level BPE."""
    config = json.loads(Path(tokenizer_path).read_text("utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level BPE")

    non_printable_bytes = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    code_point_to_byte = dict(enumerate(non_printable_bytes, 0x100))
    special_ids = {token["content"].encode(): token["id"] for token in added_tokens}
    ids = {
        name: token
        for name, token in model["vocab"].items()
        if name.encode() not in special_ids
    }
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return Vocabulary(
        {
            token: name.translate(code_point_to_byte).encode("latin-1")
            for name, token in ids.items()
        },
        [(ids[left], ids[right], ids[left + right]) for left, right in pairs],
        special_ids,
        ByteLevelPreTokenizer(character_kinds(), special_ids),
    )
