"""Lookup tables for a byte-level BPE tokenizer, loaded from a ``tokenizers`` JSON file."""

import json
import os
import re
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from pathlib import Path

from tokenizers import Regex, pre_tokenizers

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Printable bytes map to their own code points in the vocabulary; the rest map to characters starting at U+0100.
VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Splits text into pieces that merges never cross. L, N and S are the letter, number and whitespace classes.
PRETOKENIZER_PATTERN = (
    " ?[{L}]+|'s|'t|'re|'ve|'m|'ll|'d| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)

# Exclusive upper bounds of the Basic Multilingual Plane and of all Unicode planes with letters, numbers or whitespace.
BASIC_PLANE, ALL_PLANES = 0x10000, 0x40000


@dataclass(frozen=True)
class BpeModel:
    """Tokenizer lookup tables. ``ranks[left][right]`` is a pair's merge rank; ``merged[rank]`` is the resulting id."""

    definition: str
    token_bytes: dict[int, bytes]
    byte_ids: list[int]
    ranks: list[dict[int, int]]
    merged: list[int]
    special_ids: dict[str, int]
    piece_patterns: dict[int, str]
    lookahead: int

    def merge(self, data: bytes) -> list[int]:
        """Return the token ids of one piece, applying the lowest-ranked merge first and the leftmost on ties."""
        pair_ranks = self.ranks
        no_merge = len(self.merged)
        ids = [-1, *map(self.byte_ids.__getitem__, data), -1]
        ranks = [pair_ranks[left].get(right, no_merge) for left, right in pairwise(ids)]
        while (rank := min(ranks)) != no_merge:
            i = ranks.index(rank)
            token = ids[i] = self.merged[rank]
            del ids[i + 1], ranks[i]
            ranks[i - 1], ranks[i] = pair_ranks[ids[i - 1]].get(
                token, no_merge
            ), pair_ranks[token].get(ids[i + 1], no_merge)
        return ids[1:-1]


def load_model(path: str | None = None) -> BpeModel:
    """Load a tokenizer file, defaulting to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``.

    Only the machine that submits the job needs the file.
    """
    definition = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text(encoding="utf-8")
    config = json.loads(definition)
    _require_byte_level(config)
    unprintable = [byte for byte in range(256) if byte not in VISIBLE_BYTES]
    char_to_byte = {chr(byte): byte for byte in VISIBLE_BYTES} | {
        chr(256 + i): byte for i, byte in enumerate(unprintable)
    }
    vocab = config["model"]["vocab"]
    merges = [
        tuple(merge.split(" ") if isinstance(merge, str) else merge)
        for merge in config["model"]["merges"]
    ]
    special_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
    regular_tokens = {
        id_: bytes(map(char_to_byte.get, token))
        for token, id_ in vocab.items()
        if token not in special_ids
    }
    return BpeModel(
        definition=definition,
        token_bytes=regular_tokens
        | {id_: token.encode() for token, id_ in special_ids.items()},
        byte_ids=[vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
        ranks=rank_table(
            [(vocab[left], vocab[right]) for left, right in merges], max(vocab.values())
        ),
        merged=[vocab[left + right] for left, right in merges],
        special_ids=special_ids,
        piece_patterns={
            end: _build_pretokenizer_pattern(end) for end in (BASIC_PLANE, ALL_PLANES)
        },
        lookahead=sufficient_lookahead(merges),
    )


def rank_table(
    merges: list[tuple[int, int]], max_token_id: int
) -> list[dict[int, int]]:
    """Build a table of merge ranks indexed by left id, then right id. The sentinel id -1 never merges."""
    table = [{}] * (max_token_id + 2)
    for rank, (left, right) in enumerate(merges):
        table[left] = table[left] or {}
        table[left][right] = rank
    return table


def sufficient_lookahead(merges: list[tuple[str, str]]) -> int:
    """Return a lookahead bound: a token followed by this many symbols cannot be changed by further input.

    Tokens at the end of the buffer are unstable because they depend on future input. A merge ``(left, right)``
    propagates that instability to ``left`` if the first unstable token could have become ``right``, which it can
    only do by extending to the right. Merges apply in rank order, so instability propagates along chains of
    increasing rank and is bounded by the longest chain (cf. Berglund and van der Merwe, "Formalizing BPE
    tokenization", 2023).
    """
    left_parts: dict[str, str] = {}
    lookaheads: dict[str, int] = {}
    for left, right in merges:
        if left + right in left_parts or any(
            len(part) > 1 and part not in left_parts for part in (left, right)
        ):
            raise ValueError(
                f"The merge of {left!r} and {right!r} comes before its parts or repeats a token."
            )
        right_lookahead, prefix = 0, right
        while prefix:
            right_lookahead = max(right_lookahead, lookaheads.get(prefix, 0))
            prefix = left_parts.get(prefix)
        lookaheads[left] = max(lookaheads.get(left, 0), len(left) + right_lookahead)
        left_parts[left + right] = left
    return max(lookaheads.values(), default=0)


def _require_byte_level(config: dict) -> None:
    model = config["model"]
    pretokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        config["normalizer"],
        pretokenizer.get("add_prefix_space"),
        not pretokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ["dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"],
    )
    for token in config["added_tokens"]:
        unsupported += [
            token["single_word"],
            token["lstrip"],
            token["rstrip"],
            " " in token["content"],
        ]
    if (model["type"], pretokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported
    ):
        raise ValueError(
            "Only plain byte-level BPE is supported, without normalizer, affixes or dropout."
        )


@cache
def _build_pretokenizer_pattern(end: int) -> str:
    """Build the pre-tokenizer regex for texts whose code points are all below ``end``."""
    classes = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}
    return PRETOKENIZER_PATTERN.format_map(
        {
            name: _expand_character_class(pattern, end)
            for name, pattern in classes.items()
        }
    )


def _expand_character_class(character_class: str, end: int) -> str:
    """Expand a class into the ranges ``tokenizers`` matches, since regex engines use different Unicode versions."""
    splitter = pre_tokenizers.Split(
        Regex(f"{character_class}+"), "removed", invert=True
    )
    blocks = (
        "".join(map(chr, range(start, start + 0x800)))
        for start in range(0, end, 0x800)
        if start != 0xD800
    )
    runs = (run for block in blocks for run, _ in splitter.pre_tokenize_str(block))
    return "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in runs)
