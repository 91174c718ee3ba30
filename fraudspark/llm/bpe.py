"""Byte-level BPE encoding and decoding, with texts split at guaranteed token boundaries.

If two bytes are never adjacent in any vocabulary token, no merge can join them, so a text can be split between them
without changing its encoding. Combined with the tokenizer's word boundaries, these splits produce short fragments
even in text without spaces. The distinct fragments of a batch are encoded independently with vectorised operations,
and their token ids are concatenated. No shuffle is required.
"""

import json
import os
import re
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import pre_tokenizers

from fraudspark.llm.batches import apply_to_columns, apply_to_text
from fraudspark.llm.ragged import (
    Ragged,
    character_starts,
    map_characters,
    ranges,
    run_starts,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
# Suffixes that form a separate word together with the preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
PASSAGE_BYTES = 2**20

_WORD_END = re.compile(rb"[!-~](?=[ \n])")
_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
_NO_MERGE = np.uint32(2**32 - 1)


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE tokenizer. ``merge_pairs`` and ``merge_results`` are ordered by merge rank."""

    tokens: Ragged
    byte_ids: np.ndarray
    merge_pairs: pd.Index
    merge_results: np.ndarray
    joinable: np.ndarray
    added_ids: dict[bytes, int]

    @classmethod
    def load(cls, path: str | None = None) -> "ByteBpe":
        """Load a ``tokenizers`` JSON file, by default from the directory set in ``TOKENIZER_DIR``.

        Truncation, padding and post-processing are not applied. Other settings that would change the ids raise a
        ``ValueError``. Executors do not need the file.
        """
        config = json.loads(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
            ).read_bytes()
        )
        _require_plain_byte_level(config)
        ids = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        id_to_bytes = {
            token_id: bytes(map(alphabet.index, token))
            for token, token_id in ids.items()
        }
        added_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        id_to_bytes |= {
            token_id: token_bytes for token_bytes, token_id in added_ids.items()
        }
        tokens = Ragged.of_bytes(
            pa.array(map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary())
        )

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        lefts, rights, results = (
            np.array([(ids[a], ids[b], ids[a + b]) for a, b in merges], int)
            .reshape(-1, 3)
            .T
        )
        token_ranks = np.full(tokens.n_sequences, -1)
        token_ranks[results] = np.arange(len(results))
        if (
            np.maximum(token_ranks[lefts], token_ranks[rights])
            > np.arange(len(results))
        ).any():
            raise ValueError("A merge uses a token that only a later merge makes")

        joinable = np.zeros((256, 256), bool)
        pair_starts = tokens.windows(2).values
        joinable[tokens.values[pair_starts], tokens.values[pair_starts + 1]] = True
        byte_ids = np.array([ids[character] for character in alphabet])
        return cls(
            tokens,
            byte_ids,
            pd.Index(lefts * tokens.n_sequences + rights),
            results,
            joinable,
            added_ids,
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize the full ``text``, adding or replacing ``token_ids``. Null or empty text yields an empty list.

        Literal occurrences of added tokens, such as the end-of-text marker, are encoded as those tokens.
        """
        return docs.withColumn(
            "token_ids",
            apply_to_text(docs.sparkSession, self.encode_batch, "array<int>"),
        )

    def decode(self, rows: DataFrame) -> DataFrame:
        """Decode ``token_ids``, including added tokens, and add or replace the ``decoded`` column.

        Null or unknown ids are skipped, and a null list decodes to an empty string. Invalid UTF-8 is converted to
        replacement characters.
        """
        return rows.withColumn(
            "decoded",
            apply_to_columns(
                rows.sparkSession, self.decode_batch, "string", "token_ids"
            ),
        )

    def encode_batch(self, column: pa.Array) -> pa.ListArray:
        """Encode each text to token ids. Long texts are split into passages to bound memory usage."""
        texts = Ragged.of_bytes(column)
        passages = (
            texts.between(*bounds)
            for bounds in pairwise(self._passage_borders(texts.values))
        )
        ids, offsets = zip(*map(self._encode_passage, passages))
        return Ragged(np.concatenate(ids), sum(offsets)).to_lists()

    def decode_batch(self, column: pa.Array) -> pa.Array:
        """Decode each list of token ids to a string."""
        ids = Ragged.of_lists(column)
        ids = ids.keep((ids.values >= 0) & (ids.values < self.tokens.n_sequences))
        token_bytes = pa.ListArray.from_arrays(
            ids.offsets, self.tokens.to_bytes().take(ids.values.astype(int))
        )
        texts = pc.binary_join(token_bytes, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def cuts(self, texts: Ragged) -> np.ndarray:
        """Return the byte offsets that no token can span, including the start and end of every text."""
        starts, ends = self._added_spans(texts)
        is_boundary = _find_word_boundaries(
            Ragged(texts.values, np.sort(np.concatenate([texts.offsets, starts, ends])))
        )
        is_boundary[1:-1] |= ~self.joinable[texts.values[:-1], texts.values[1:]]
        is_boundary[ranges(starts + 1, ends - starts - 1).values] = False
        return np.flatnonzero(is_boundary)

    def _passage_borders(self, data: np.ndarray) -> list[int]:
        """Return passage offsets at word ends where splitting affects neither merges nor pre-tokenization."""
        offsets = [0]
        while len(offsets) == 1 or offsets[-1] < len(data):
            word_ends = (
                match.end()
                for match in _WORD_END.finditer(data, offsets[-1] + PASSAGE_BYTES)
            )
            offsets.append(
                next(
                    (
                        end
                        for end in word_ends
                        if not self.joinable[data[end - 1], data[end]]
                    ),
                    len(data),
                )
            )
        return offsets

    def _encode_passage(self, texts: Ragged) -> Ragged:
        boundaries = self.cuts(texts)
        fragments = Ragged(texts.values, boundaries).to_bytes().dictionary_encode()
        ids = self._merge(self._symbols(fragments.dictionary)).take(
            fragments.indices.to_numpy()
        )
        return Ragged(
            ids.values.astype(np.int32),
            ids.offsets[boundaries.searchsorted(texts.offsets)],
        )

    def _added_spans(self, texts: Ragged) -> np.ndarray:
        """Return the start and end offsets of added tokens in the texts, using leftmost-longest matching."""
        data = texts.values.tobytes()
        present_tokens = sorted(
            (token for token in self.added_ids if token in data), key=len, reverse=True
        )
        pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
        text_bounds = pairwise(texts.offsets.tolist()) if present_tokens else ()
        spans = [
            match.span()
            for start, end in text_bounds
            for match in pattern.finditer(data, start, end)
        ]
        return np.array(spans, int).reshape(-1, 2).T

    def _symbols(self, fragments: pa.Array) -> Ragged:
        """Convert each fragment to its initial symbols: one id per byte, or a single id for an added token."""
        data, offsets = Ragged.of_bytes(fragments)
        symbols = self.byte_ids[data]
        keep_mask = np.ones(len(data), bool)
        fragment_indices = pc.index_in(
            pa.array(list(self.added_ids), pa.binary()), fragments
        ).to_pylist()
        for index, token_id in zip(fragment_indices, self.added_ids.values()):
            if index is not None:
                symbols[offsets[index]] = token_id
                keep_mask[offsets[index] + 1 : offsets[index + 1]] = False
        return Ragged(symbols, offsets).keep(keep_mask)

    def _merge(self, fragments: Ragged) -> Ragged:
        """Repeatedly apply each fragment's lowest-rank merge, from left to right, until no merges remain."""
        symbols = fragments.values
        fragment_ids = fragments.owners()
        finished = [(symbols[:0], fragment_ids[:0])]
        while len(symbols):
            starts = run_starts(fragment_ids)
            # get_indexer returns -1 for a missing pair, which wraps to _NO_MERGE when cast to uint32.
            pairs = symbols * self.tokens.n_sequences + np.roll(symbols, -1)
            ranks = self.merge_pairs.get_indexer(pairs).astype(np.uint32)
            ranks[starts - 1] = _NO_MERGE
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(symbols))
            )
            active = min_ranks != _NO_MERGE
            finished.append((symbols[~active], fragment_ids[~active]))

            positions = _drop_overlapping_pairs(
                np.flatnonzero(active & (ranks == min_ranks))
            )
            symbols[positions] = self.merge_results[ranks[positions]]
            active[positions + 1] = False
            symbols = symbols[active]
            fragment_ids = fragment_ids[active]
        symbols, fragment_ids = map(np.concatenate, zip(*finished))
        return Ragged.of_owners(
            symbols[np.argsort(fragment_ids, kind="stable")],
            fragment_ids,
            fragments.n_sequences,
        )


def _drop_overlapping_pairs(places: np.ndarray) -> np.ndarray:
    """Keep every other position in each run of overlapping pairs (as in ``aaaa``), starting with the first."""
    chain_starts = np.maximum.accumulate(
        np.where(np.diff(places, prepend=-2) > 1, places, 0)
    )
    return places[(places - chain_starts) % 2 == 0]


def _find_word_boundaries(texts: Ragged) -> np.ndarray:
    """Return a mask of word boundaries over all byte offsets, including the end offset.

    A word is a contraction or a run of letters, numbers, other symbols or whitespace. The last whitespace character
    before another word is split off, and is prepended to that word if it is a plain space.
    """
    data = texts.values
    starts = character_starts(texts)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[texts.offsets] = True
    char_classes = map_characters(texts, _classify_character, np.uint8)

    precedes_word = (
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~is_text_boundary[starts[1:]]
    )
    is_prefix_space = precedes_word & (data[starts[:-1]] == ord(" "))
    is_boundary = is_text_boundary.copy()
    is_boundary[
        starts[1:][(char_classes[1:] != char_classes[:-1]) & ~is_prefix_space]
    ] = True
    is_boundary[starts[:-1][precedes_word]] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    for suffix in CONTRACTIONS:
        positions = apostrophes
        for offset, byte in enumerate(suffix, 1):
            positions = positions[~is_text_boundary[positions + offset]]
            positions = positions[data[positions + offset] == byte]
        is_boundary[positions + 1] = False
        is_boundary[positions + 1 + len(suffix)] = True
    return is_boundary


def _classify_character(character: str) -> int:
    """Classify a character using ``tokenizers``, the reference library, as Python's Unicode tables may differ."""
    pre_tokenize = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
    examples = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
    return next(
        (
            kind
            for kind, example in examples.items()
            if len(pre_tokenize(example + character)) == 1
        ),
        _SPACE,
    )


def _byte_alphabet() -> str:
    """Return the byte-to-Unicode alphabet: visible bytes map to themselves, the rest sequentially from U+0100."""
    substitutes = map(chr, range(256, 512))
    return "".join(
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    )


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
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
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "Only plain byte-level BPE is supported, without a normaliser, affixes or dropout"
        )
