"""Turning whole Arrow batches of text into the ids of a published tokenizer, inside tasks."""

from __future__ import annotations

import json
import os
import string
import unicodedata
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from touchline.llm.text import RaggedArray, lengths_to_offsets, text_bytes, translate

# The ids of the words seen so far are remembered up to this much memory. Then the less used half is forgotten.
REMEMBERED_BYTES = 32 << 20

_ENCODE_BATCH_SIZE = 512

# A text is cut between two characters if the ending of the first has a bit that the opening of the second has.
_BEFORE_BLANK, _BEFORE_PUNCTUATION = 1, 2


class TextEncoder:
    """Gives the ids that the tokenizer gives a whole text, without adding special tokens.

    A byte-level tokenizer never joins white space to what is before it, nor punctuation to a letter. Its texts are
    therefore cut at such places, and each different word is encoded once. Any other tokenizer gets its texts whole.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        parsed = json.loads(definition)
        self._is_byte_level = _is_byte_level(parsed)
        if self._is_byte_level:
            self._openings = _openings(parsed)
            self._endings = _endings()
            self._token_bytes = _token_bytes(parsed)
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._uses = np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """The ids of each text. A null text has none."""
        data, offsets = text_bytes(texts)
        is_cut = self._safe_cuts(data)
        is_cut[offsets] = True
        cuts = np.flatnonzero(is_cut).astype(np.int32)
        buffers = [None, pa.py_buffer(cuts), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.binary(), len(cuts) - 1, buffers
        ).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return RaggedArray(
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(cuts, offsets)],
        )

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """For each place among the bytes, whether it is certain that no token reaches across it."""
        is_cut = np.zeros(len(data) + 1, bool)
        if self._is_byte_level:
            openings = translate(data[2:], self._openings)
            places = np.flatnonzero(openings > 0)
            is_cut[places + 2] = (
                self._endings[data[places], data[places + 1]] & openings[places]
            )
        return is_cut

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """The ids of different words, from memory where possible."""
        if self._words.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            kept = np.sort(
                np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
            )
            self._words, self._ids, self._uses = (
                self._words.take(kept),
                self._ids.take(kept),
                self._uses[kept] // 2,
            )
        matches = pc.index_in(self._words, words)
        numbers = np.full(len(words), -1)
        numbers[matches.drop_null().to_numpy()] = pc.indices_nonzero(matches.is_valid())
        new = words.filter(numbers < 0)
        numbers[numbers < 0] = len(self._words) + np.arange(len(new))
        self._words, self._ids = pa.concat_arrays([self._words, new]), pa.concat_arrays(
            [self._ids, self._encoded(new)]
        )
        self._uses = np.pad(self._uses, (0, len(new)))
        self._uses[numbers] += 1
        return self._ids.take(numbers)

    def _encoded(self, words: pa.Array) -> pa.ListArray:
        """Each call to the tokenizer is costly, so words go to it end to end wherever they cannot run together."""
        data, offsets = text_bytes(words)
        opens_run = ~self._safe_cuts(data)[offsets]
        opens_run[::_ENCODE_BATCH_SIZE] = True
        texts = (
            data[start:stop].tobytes().decode()
            for start, stop in pairwise(offsets[opens_run])
        )
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        runs = pa.array(
            [np.array(encoding.ids, np.uint32) for encoding in encodings],
            self._ids.type,
        )
        if opens_run.all():
            return runs
        token_offsets = lengths_to_offsets(self._token_bytes[runs.values.to_numpy()])
        return pa.ListArray.from_arrays(
            np.searchsorted(token_offsets, offsets), runs.values
        )


@lru_cache(maxsize=1)
def task_encoder(definition: str) -> TextEncoder:
    """The encoder of this worker process, which keeps to the one core that its task has been given."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(definition)


def _is_byte_level(definition: dict) -> bool:
    """Whether the tokenizer splits by the usual byte-level pattern, and its tokens spell exactly the text."""
    splitter = definition["pre_tokenizer"] or {}
    model = definition["model"]
    if splitter.get("type") != "ByteLevel" or model.get("type") != "BPE":
        return False
    changes = [
        definition["normalizer"],
        splitter["add_prefix_space"],
        not splitter.get("use_regex", True),
    ]
    changes += [
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    changes += [
        token[flag]
        for token in definition["added_tokens"]
        for flag in ("lstrip", "rstrip", "single_word")
    ]
    return not any(changes) and model["vocab"].keys() >= set(ByteLevel.alphabet())


def _token_bytes(definition: dict) -> np.ndarray:
    """How many bytes of text each id stands for."""
    sizes = {
        number: len(token) for token, number in definition["model"]["vocab"].items()
    }
    sizes |= {
        token["id"]: len(token["content"].encode())
        for token in definition["added_tokens"]
    }
    return np.array([sizes.get(number, 0) for number in range(max(sizes) + 1)])


def _openings(definition: dict) -> bytes:
    """For each byte, the kind of cut that may come before it. None can fall inside one of the added tokens."""
    kinds = dict.fromkeys(" \t\r\n", _BEFORE_BLANK) | dict.fromkeys(
        string.punctuation, _BEFORE_PUNCTUATION
    )
    kinds |= {
        character: 0
        for token in definition["added_tokens"]
        for character in token["content"]
    }
    return bytes(kinds.get(chr(byte), 0) for byte in range(256))


def _endings() -> np.ndarray:
    """By the last two bytes of a character, the kinds of cut that may follow it.

    Only letters of long standing count as such, since the tokenizer may know another version of Unicode.
    """
    endings = np.full((256, 256), _BEFORE_BLANK, np.uint8)
    for character in map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1)):
        spelt = character.encode()
        if character.isspace():
            endings[..., *spelt[-2:]] = 0
        elif (
            len(spelt) <= 2
            and character.isalpha()
            and unicodedata.ucd_3_2_0.category(character)[0] == "L"
        ):
            endings[..., *spelt] = _BEFORE_BLANK | _BEFORE_PUNCTUATION
    return endings
