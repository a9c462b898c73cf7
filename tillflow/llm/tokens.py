"""Token ids of whole texts, by a public byte-level tokenizer file."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa

from tillflow.llm.words import byte_class, run_hashes, text_bytes

#: Pieces of text whose ids a worker remembers.
REMEMBERED = 1_000_000

SPACE = byte_class(b" \t\n\v\f\r")
MARK = byte_class(bytes(c for c in range(33, 127) if not chr(c).isalnum()))
ALNUM = byte_class(bytes(c for c in range(128) if chr(c).isalnum()))
#: Control characters that some readers take for white space.
UNSURE = byte_class(b"\x1c\x1d\x1e\x1f")


def default_tokenizer() -> str:
    """The tokenizer file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_begins(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Places where the tokenizer's split pattern always starts anew.

    These are white space after a visible character, and a punctuation mark
    after an ASCII or accented Latin letter or a digit. No token spans them.
    """
    cut = np.zeros(len(data), bool)
    if len(data) > 1:
        before, here = data[:-1], data[1:]
        blank = SPACE | UNSURE
        visible = ~blank[before]
        lead = np.append(np.uint8(0), data[:-2])
        latin = (lead == 0xC3) & (before != 0x97) & (before != 0xB7)
        # White space beyond ASCII ends in a byte from 0x80 on, after one of these leads.
        visible &= ALNUM[before] | latin | (before < 128) | ~np.isin(lead, (0xC2, 0x80, 0x81, 0x9A))
        cut[1:] = (visible & SPACE[here]) | ((ALNUM[before] | latin) & MARK[here])
    cut[starts[:-1][starts[:-1] < len(data)]] = True
    return np.flatnonzero(cut)


class Encoder:
    """Encodes batches of texts. The ids of a piece of text seen before are
    looked up by its 64-bit hash, which gives the same ids as whole texts."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task a core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        added = sorted((t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.added = re.compile(b"|".join(map(re.escape, added)) or b"(?!)")
        self.forget()

    def forget(self) -> None:
        """Start anew with one piece: the end of a text, id 0."""
        self.place, self.ids, self.at = {}, np.zeros(1, np.uint32), np.array([0, 1])

    def begins(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Where pieces begin. An added token such as ``<|endoftext|>`` that a
        text spells out is a piece of its own, since it has an id of its own."""
        begins, raw = piece_begins(data, starts), data.tobytes()
        if not self.added.search(raw):
            return begins
        spans = np.array([m.span() for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()) for m in self.added.finditer(raw, a, b)],
                         np.int64).reshape(-1, 2)
        inside = np.searchsorted(spans[:, 0], begins, "left") > np.searchsorted(spans[:, 1], begins, "right")
        begins = np.union1d(begins[~inside], spans)
        return begins[begins < len(data)]

    def learn(self, data: np.ndarray, hashes: list[int], begins: np.ndarray, ends: np.ndarray) -> None:
        raw = data.tobytes()
        texts = [raw[a:b].decode() for a, b in zip(begins.tolist(), ends.tolist())]
        new = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        self.place.update(zip(hashes, range(len(self.at) - 1, len(self.at) - 1 + len(new))))
        self.at = np.append(self.at, self.at[-1] + np.cumsum([len(x) for x in new]))
        self.ids = np.append(self.ids, np.array([i for x in new for i in x], np.uint32))

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids with a 0 after each text, and where each text's ids start
        (one more start ends the last). Null texts count as empty."""
        data, starts = text_bytes(column)
        begins = self.begins(data, starts)
        hashes, first, of = np.unique(run_hashes(data, begins), return_index=True, return_inverse=True)
        if len(self.place) > REMEMBERED:
            self.forget()
        known = [self.place.get(h, 0) for h in hashes.tolist()]
        new = np.flatnonzero(np.array(known, np.int64) == 0)
        if len(new):
            self.learn(data, hashes[new].tolist(), begins[first[new]], np.append(begins, len(data))[first[new] + 1])
            known = [self.place[h] for h in hashes.tolist()]
        text_ends = np.searchsorted(begins, starts[1:])
        pieces = np.insert(np.array(known, np.int64)[of], text_ends, 0)
        counts = self.at[pieces + 1] - self.at[pieces]
        ends = np.cumsum(counts)
        ids = self.ids[np.arange(counts.sum()) + np.repeat(self.at[pieces] - ends + counts, counts)]
        return ids, np.append(0, ends[text_ends + np.arange(len(text_ends))])


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The worker's own encoder, kept from task to task."""
    return Encoder(path)
