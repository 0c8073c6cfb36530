"""Load a BPE tokenizer and expose the metadata Spark needs to tokenize text word by word."""

from __future__ import annotations

import json
import os
import re
import string
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from claimloom.llm.batches import to_binary_array, lengths_to_offsets

# Listed individually because Java's regex engine matches a class of literals several times faster than one of ranges.
_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_SYMBOLS = re.escape(
    "".join(char for char in string.punctuation if char not in "'<")
)

# Each pattern splits only at guaranteed token boundaries for its tokenizer type, regardless of the Unicode versions
# used by Java and the tokenizer. Encoding word by word therefore gives the same ids as encoding the whole text.
#
# Tokenizers with an end-of-word suffix drop whitespace. Also splitting after Latin letters followed by another ASCII
# character, after digits, and after punctuation followed by a letter or digit makes the word table much smaller.
# An apostrophe may start a contraction and "<" a special token, so both stay attached to whatever follows.
_BARE_WORD_PATTERN = rf"(?=\S)(?:[{_LATIN_LETTERS}]++(?!\P{{ASCII}})|\d|[{_PLAIN_SYMBOLS}]++(?=\p{{Alnum}})|\S+)"
# Byte-level tokenizers keep whitespace and attach it to the following word.
_SPACED_WORD_PATTERN = r"(?U)\s*+\S+|\s+"


@dataclass(frozen=True)
class Vocabulary:
    """A ``tokenizers`` BPE tokenizer that is either byte-level or has an end-of-word suffix and no decoder."""

    tokenizer: Tokenizer
    is_byte_level: bool

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a tokenizer file on the machine that submits the job, with truncation and padding disabled."""
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        spec = json.loads(tokenizer.to_str())
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        decoder = spec["decoder"] or {}
        is_byte_level = (
            pre_tokenizer.get("type") == decoder.get("type") == "ByteLevel"
            and pre_tokenizer["use_regex"]
            and not (pre_tokenizer["add_prefix_space"] or spec["normalizer"])
        )
        is_suffix_based = (
            model.get("end_of_word_suffix")
            and not decoder
            and _splits_bare_words(tokenizer)
        )
        if model["type"] != "BPE" or not (is_byte_level or is_suffix_based):
            raise ValueError(
                f"{path} is not a BPE tokenizer that is known to encode each word on its own."
            )
        return cls(tokenizer, is_byte_level)

    @property
    def word_pattern(self) -> str:
        return _SPACED_WORD_PATTERN if self.is_byte_level else _BARE_WORD_PATTERN

    @property
    def separator(self) -> bytes:
        """The separator inserted between tokens when decoding."""
        return b"" if self.is_byte_level else b" "

    @property
    def id_type(self) -> np.dtype:
        """The smallest dtype (uint16 or uint32) that holds every token id."""
        return np.dtype(
            "<u2" if max(self.tokenizer.get_vocab().values()) < 2**16 else "<u4"
        )

    def pieces(self) -> pa.RecordBatch:
        """Return each token's ``id`` and bytes (``piece``), including special tokens."""
        vocab = self.tokenizer.get_vocab()
        byte_decoder = _build_byte_decoder() if self.is_byte_level else {}
        pieces = [
            (
                bytes(map(byte_decoder.get, piece))
                if byte_decoder.keys() >= set(piece)
                else piece.encode()
            )
            for piece in vocab
        ]
        return pa.record_batch(
            {
                "id": pa.array(list(vocab.values()), pa.int32()),
                "piece": pa.array(pieces, pa.binary()),
            }
        )


def encode_words(
    tokenizer: Tokenizer, words: pa.Array, id_type: np.dtype
) -> pa.BinaryArray:
    """Encode each word and return its token ids as the raw bytes of an ``id_type`` array."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    ids = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(
            words.to_pylist(), add_special_tokens=False
        )
    ]
    data = np.fromiter(chain.from_iterable(ids), id_type).view(np.uint8)
    return to_binary_array(
        data,
        lengths_to_offsets(np.fromiter(map(len, ids), np.int64)) * id_type.itemsize,
    )


def _splits_bare_words(tokenizer: Tokenizer) -> bool:
    """Check whether the tokenizer drops whitespace and splits between letter runs, single digits and punctuation."""
    unsplit_ids, split_ids = (
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in ("ab12--cd's", "ab 1\n2 -- cd  's")
    )
    return unsplit_ids == split_ids


def _build_byte_decoder() -> dict[str, int]:
    """Map byte-level BPE characters to bytes. Visible Latin-1 bytes keep their code points; the rest start at 256."""
    printable = [code for code in range(256) if chr(code).isprintable() and code != 32]
    remapped = sorted(set(range(256)) - set(printable))
    return {chr(code): code for code in printable} | {
        chr(256 + offset): code for offset, code in enumerate(remapped)
    }
