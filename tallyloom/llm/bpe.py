"""Byte-pair encoding of whole texts, and decoding.

A word is merged with a priority queue of merge ranks over a doubly linked
list of symbols: the queue yields the best-ranked pair, entries whose symbols
have changed since are skipped, and each merge adds the two pairs it creates.
Decoding concatenates the strings of the vocabulary.

Text is normalised and split as the tokenizer's file says.  White space never
ends up inside a word there, so the ids of a text are those of its stretches
between white space, one after another, and each stretch is encoded once and
then remembered in a cache of bounded size.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache
from heapq import heappop, heappush

from pyspark.sql import DataFrame

from tallyloom.llm.common import flat_map_rows, kept_by_worker, text_bytes

CACHED_STRETCHES = 400_000
LATIN_UNTIL = 0x250
# First bytes, in UTF-8, of the marks that can become one character with a letter from A to Z.
MARKS = (b"\xcc", b"\xcd")


class StretchCache(dict):
    """Packed ids by stretch of text.

    When ``limit`` new stretches have come in, those seen before the last
    ``limit`` are forgotten.
    """

    def __init__(self, encode, limit: int = CACHED_STRETCHES):
        super().__init__()
        self.encode, self.limit, self.older = encode, limit, {}

    def __missing__(self, stretch: bytes) -> bytes:
        ids = self.older.get(stretch)
        if ids is None:
            ids = self.encode(stretch)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[stretch] = ids
        return ids


def has_marks(text: bytes) -> bool:
    return any(mark in text for mark in MARKS)


def pack_ids(ids) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    packed = array("I", ids)
    return packed.tobytes()


class Encoder:
    """Base of encoders that work stretch by stretch; see ``encode_stretch``."""

    def __init__(self, specification: str):
        from tokenizers import Tokenizer

        spec = json.loads(specification)
        spec["truncation"] = spec["padding"] = None
        self.tokenizer = Tokenizer.from_str(json.dumps(spec))
        normalizer = self.tokenizer.normalizer
        # Lower-casing first lets more stretches share a cache entry, but could
        # turn ordinary text into one of the added tokens.
        self.folds_case = normalizer is not None and normalizer.normalize_str("A") == "a"
        self.added = [t["content"].lower().encode("utf-8") for t in spec["added_tokens"]]
        # Most stretches are Latin letters, perhaps with a mark after them.  Where
        # the tokenizer keeps letters together, they go straight to the model, each
        # as the tokenizer writes it.
        self.letters = {}
        if self.split("abc,") == ["abc", ","]:
            written = {c: self.split(c) for c in map(chr, range(LATIN_UNTIL)) if c.isalpha()}
            self.letters = {c: words[0] for c, words in written.items() if len(words) == 1}
        self.cache = StretchCache(self.encode_new)

    def split(self, text: str) -> list[str]:
        """The words that the model sees, for text without added tokens."""
        if self.tokenizer.normalizer is not None:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def encode_new(self, stretch: bytes) -> bytes:
        text = stretch.decode("utf-8")
        if self.letters.keys() >= set(text):
            return pack_ids(self.encode_word("".join(map(self.letters.__getitem__, text))))
        if text[-1] in ".,!?" and self.letters.keys() >= set(text[:-1]):
            return (self.cache[stretch[:-1]] if text[:-1] else b"") + pack_ids(self.encode_stretch(text[-1]))
        return pack_ids(self.encode_stretch(text))

    def encode_stretch(self, text: str) -> list[int]:
        raise NotImplementedError

    def encode_word(self, word: str) -> list[int]:
        raise NotImplementedError

    def encode(self, text: bytes) -> bytes:
        """Packed token ids of a whole text given in UTF-8."""
        if self.folds_case:
            lower = text.lower()
            if not any(token in lower for token in self.added):
                if has_marks(text):
                    # The tokenizer joins marks to letters before it folds case, and
                    # some letters have a form with the mark in lower case only.
                    stretches = [s if has_marks(s) else s.lower() for s in text.split()]
                    return b"".join(map(self.cache.__getitem__, stretches))
                text = lower
        return b"".join(map(self.cache.__getitem__, text.split()))


class LibraryEncoder(Encoder):
    """Encodes each stretch with the tokenizers library."""

    def encode_stretch(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode_word(self, word: str) -> list[int]:
        return [token.id for token in self.tokenizer.model.tokenize(word)]


class MergeQueueEncoder(Encoder):
    """Encodes each stretch with the merge queue of this module."""

    def __init__(self, specification: str):
        super().__init__(specification)
        spec = json.loads(specification)
        model = spec["model"]
        vocabulary = model["vocab"]
        self.suffix = model.get("end_of_word_suffix") or ""
        self.symbols = vocabulary
        self.merges = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.merges.setdefault(
                (vocabulary[left], vocabulary[right]), (rank, vocabulary[left + right])
            )
        self.strings = {i: s for s, i in vocabulary.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings.update({i: s for s, i in self.special.items()})
        self.encode_word = lru_cache(CACHED_STRETCHES // 4)(self.encode_word)
        self.split_special = re.compile(
            "(" + "|".join(re.escape(s) for s in sorted(self.special, key=len, reverse=True)) + ")"
        )

    def encode_stretch(self, text: str) -> list[int]:
        ids = []
        for part in self.split_special.split(text) if self.special else [text]:
            if part in self.special:
                ids.append(self.special[part])
                continue
            for word in self.split(part):
                ids.extend(self.encode_word(word))
        return ids

    def encode_word(self, word: str) -> list[int]:
        """Ids of one pre-split word; characters outside the vocabulary are left out."""
        names = [*word[:-1], word[-1] + self.suffix]
        ids = [self.symbols[s] for s in names if s in self.symbols]
        return merge_symbols(ids, self.merges)

    def decode(self, packed: bytes) -> str:
        """The vocabulary strings of packed ids, separated by spaces."""
        return " ".join(map(self.strings.__getitem__, memoryview(packed).cast("I").tolist()))


def merge_symbols(ids: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Apply merges, best rank first and leftmost among equals, until none is left.

    ``merges`` gives for a pair of ids its rank and the id that replaces it.
    """
    n = len(ids)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    queue = []

    def offer(i: int) -> None:
        if i >= 0 and after[i] < n:
            found = merges.get((ids[i], ids[after[i]]))
            if found:
                heappush(queue, (found[0], i, found[1]))

    for i in range(n):
        offer(i)
    while queue:
        rank, i, merged = heappop(queue)
        j = after[i]
        if ids[i] < 0 or j >= n or merges.get((ids[i], ids[j])) != (rank, merged):
            continue  # one of the two symbols has been merged meanwhile
        ids[i], ids[j] = merged, -1
        after[i] = after[j]
        if after[i] < n:
            before[after[i]] = i
        offer(before[i])
        offer(i)
    return [i for i in ids if i >= 0]


def worker_encoder(kind: type, specification: str) -> Encoder:
    """The encoder of this Python worker; it keeps its cache from task to task."""
    return kept_by_worker((kind.__name__, hash(specification)), lambda: kind(specification))


def encode_and_decode(docs: DataFrame, specification: str) -> DataFrame:
    """``doc_id, token_ids, decoded`` for every row of ``docs``.

    ``specification`` is the content of a tokenizers JSON file with a BPE
    model and no decoder.  ``token_ids`` holds little-endian unsigned 32-bit
    integers.  A null, empty or blank text has no ids and decodes to an empty
    text.  Repeated rows and rows without ``doc_id`` are encoded like any
    other; further columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(specification)

    def make():
        encoder = worker_encoder(MergeQueueEncoder, shared.value)

        def row(doc_id, text):
            ids = encoder.encode(text)
            yield doc_id, ids, encoder.decode(ids)

        return row

    kind = docs.schema["doc_id"].dataType.simpleString()
    return flat_map_rows(
        docs.select("doc_id", text_bytes().alias("text")),
        make,
        f"doc_id {kind}, token_ids binary, decoded string",
    )
