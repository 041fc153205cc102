"""Reading a byte-level BPE tokenizer's file into plain tables that travel with a task."""

import json
import sys
import unicodedata
from pathlib import Path
from typing import NamedTuple

import numpy as np
import regex
from tokenizers import pre_tokenizers

LETTER, NUMBER, OTHER, SPACE = range(4)


class Vocabulary(NamedTuple):
    """`tokens` has each id's bytes, `merges` the left, right and merged id by rank, `classes` each code point's."""

    tokens: list[bytes]
    merges: np.ndarray
    special_ids: dict[str, int]
    classes: np.ndarray


def _build_symbol_to_byte_map() -> dict[str, int]:
    """Tokenizer files spell printable Latin-1 bytes as themselves, and the others in order from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(0x100)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + place): byte for place, byte in enumerate(others)
    }


def _classes() -> np.ndarray:
    """Unicode versions disagree on whether the newest characters are letters, so the tokenizer is asked about those."""
    everything = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    splitter = pre_tokenizers.ByteLevel(add_prefix_space=False)
    classes = np.full(len(everything), OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        for character in regex.findall(pattern, everything):
            if (
                unicodedata.category(character) != "Cn"
                or len(splitter.pre_tokenize_str(f"!{character}")) > 1
            ):
                classes[ord(character)] = kind
    return classes


def load_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE file of the tokenizers library. Options that would change the ids are refused."""
    file = json.loads(Path(path).read_text(encoding="utf-8"))
    model = file["model"]
    splitter = file["pre_tokenizer"] or {}
    added = file["added_tokens"]
    options = [
        file["normalizer"],
        splitter.get("add_prefix_space"),
        not splitter.get("use_regex", True),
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
            for token in added
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or splitter.get("type") != "ByteLevel"
        or any(options)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    ids = model["vocab"]
    byte_of = _build_symbol_to_byte_map()
    special_ids = {token["content"]: token["id"] for token in added}
    tokens = {
        number: bytes(map(byte_of.get, token))
        for token, number in ids.items()
        if token not in special_ids
    }
    tokens |= {number: token.encode() for token, number in special_ids.items()}
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = np.array(
        [(ids[left], ids[right], ids[left + right]) for left, right in pairs], np.int64
    ).reshape(-1, 3)
    return Vocabulary(
        [tokens.get(number, b"") for number in range(max(tokens) + 1)],
        merges,
        special_ids,
        _classes(),
    )
