"""Byte-pair encoding by a token automaton.

The merges are compiled one after the other into a deterministic automaton whose arcs are
tokens. It accepts exactly the token sequences that merging by rank would give. A merge (a, b)
adds one gadget: the new token ab may follow whatever a may follow, it leads where b leads, and
from then on b no longer follows a. A gadget stores its own arc and references to the tokens it
inherits from; an inherited arc is written into the transition table when a text first needs it,
because a vocabulary of 49,000 tokens has about 600 million of them.

A word then has one accepted path, which is searched from left to right, the longest arc first,
in time proportional to the word's length. Decoding emits the labels of the arcs.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.session import limit_batches

_ROWS = 256
"""Documents per Arrow batch that the operators return, to bound a task's memory."""
_CACHE = 250_000
"""Words whose ids a task remembers."""
_ARCS = 100_000
"""Arcs that are kept in the transition table."""


def byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies write for each of the 256 bytes."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(256, 512))
    return [chr(byte) if byte in printable else chr(next(spare)) for byte in range(256)]


class TokenAutomaton:
    """Accepts the sequences of tokens that merging by rank would give."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self.ids = vocabulary
        self._spellings = ahocorasick.Automaton()
        for token in vocabulary:
            self._spellings.add_word(token, None)
        self._reach = max(map(len, vocabulary), default=0)
        self._cut: dict[tuple[str, str], int] = {}
        self._gadget: dict[str, tuple[int, str, str]] = {}
        self._table: dict[tuple[str, str], bool] = {}
        # Halves and results refer to the vocabulary's own strings instead of holding copies.
        own = {token: token for token in vocabulary}
        for rank, (left, right) in enumerate(merges):
            self._add_gadget(rank, own.get(left, left), own.get(right, right), own.get(left + right, left + right))

    def _add_gadget(self, rank: int, left: str, right: str, merged: str) -> None:
        self._cut.setdefault((left, right), rank)
        self._gadget.setdefault(merged, (rank, left, right))

    def follows(self, token: str, after: str) -> bool:
        """Whether the automaton has an arc ``token`` from the state reached by ``after``."""
        key = (after, token)
        known = self._table.get(key)
        if known is None:
            if len(self._table) >= _ARCS:
                self._table.clear()
            known = self._table[key] = self._resolve(after, token)
        return known

    def _resolve(self, after: str, token: str) -> bool:
        # Go back through the gadgets, latest first, to the arc that each one took over. An arc
        # counts as cut only if it was cut before the gadget that inherited from it was added.
        limit = len(self._gadget) + len(self._cut) + 1
        while True:
            if self._cut.get((after, token), limit) < limit:
                return False
            made_after, made_token = self._gadget.get(after), self._gadget.get(token)
            if made_after is None and made_token is None:
                return True
            if made_token is None or (made_after is not None and made_after[0] > made_token[0]):
                limit, _, after = made_after
            else:
                # A token's first half is cut from an equal predecessor by the same gadget.
                limit, token, _ = made_token
                limit += token == made_token[2] and after == token

    def path(self, word: str, suffix: str) -> list[str]:
        """The accepted tokens that spell ``word``, whose last letter carries ``suffix``.

        Follows the longest arc first and steps back from positions that lead nowhere. The letters up
        to a position have one accepted path, so a position left once is never tried again, and no
        arc is longer than the longest token: the time grows in proportion to the word.
        """
        ids, table, longest, reach = self.ids, self._table, self._spellings.longest_prefix, self._reach
        size = len(word)
        tokens: list[str] = []
        starts: list[int] = []
        dead: set[int] = set()
        start, before, end = 0, None, size
        while start < size:
            if end == size:
                token = word[start : start + reach] + suffix if size - start <= reach else None
                if token not in ids or not (before is None or self.follows(token, before)):
                    end = min(size - 1, start + longest(word[start : start + reach]))
            while start < end < size:
                token = word[start:end]
                if token in ids:
                    allowed = before is None or table.get((before, token))
                    if allowed is None:
                        allowed = self.follows(token, before)
                    if allowed and end not in dead:
                        break
                end -= 1
            if end > start:
                tokens.append(token)
                starts.append(start)
                start, before, end = end, token, size
            elif tokens:
                dead.add(start)
                end, start = start - 1, starts.pop()
                tokens.pop()
                before = tokens[-1] if tokens else None
            else:
                raise ValueError(f"The vocabulary cannot spell {word!r}")
        return tokens


class WordEncoder:
    """Encodes texts with a word-level byte-pair vocabulary and decodes ids.

    ``settings`` is the content of a tokenizer file in the common JSON format: lower-cased NFC
    text, split into words, with a suffix on each word's last symbol.
    """

    def __init__(self, settings: str):
        tokenizer = json.loads(settings)
        model = tokenizer["model"]
        merges = [tuple(m.split(" ", 1)) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.automaton = TokenAutomaton(model["vocab"], merges)
        self.suffix = model.get("end_of_word_suffix") or ""
        self.letters = dict(enumerate(byte_letters()))
        self.special = {token["content"]: token["id"] for token in tokenizer["added_tokens"]}
        self.labels = {number: token for token, number in (model["vocab"] | self.special).items()}
        split = next(p for p in tokenizer["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.markers = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.cache: dict[str, bytes] = {}

    def _letters(self, word: str) -> str:
        return word.encode("utf-8", "replace").decode("latin-1").translate(self.letters)

    def _word(self, word: str) -> bytes:
        spelled = word if word.isascii() and word.isprintable() else self._letters(word)
        return array("i", [self.automaton.ids[token] for token in self.automaton.path(spelled, self.suffix)]).tobytes()

    def _chunk(self, chunk: str) -> bytes:
        """Packed ids of a piece of normalized text without white space."""
        if len(self.cache) >= _CACHE:
            self.cache.clear()
        if chunk.isalpha():
            ids = self._word(chunk)
        else:
            found = []
            for word in self.words.findall(chunk):
                known = self.cache.get(word) or self._word(word)
                if len(word) <= 64:
                    self.cache[word] = known
                found.append(known)
            ids = b"".join(found)
        if len(chunk) <= 64:
            self.cache[chunk] = ids
        return ids

    def _plain(self, text: str) -> bytes:
        # A capital sigma is lower-cased without regard to its place in the word.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        # str.split() also cuts at four control characters that are not white space in Unicode.
        odd = any(mark in text for mark in "\x1c\x1d\x1e\x1f")
        chunks = regex.split(r"\p{White_Space}+", text) if odd else text.split()
        known = self.cache.get
        return b"".join([known(chunk) or self._chunk(chunk) for chunk in chunks])

    def packed(self, text: str | None) -> bytes:
        """Token ids of a text as 32-bit integers, which take a fraction of a list's memory."""
        if not text:
            return b""
        if self.markers is None or "<" not in text:
            return self._plain(text)
        parts = self.markers.split(text)
        return b"".join([array("i", [self.special[part]]).tobytes() if part in self.special else self._plain(part) for part in parts])

    def encode(self, text: str | None) -> list[int]:
        """Token ids of a text; none for a null or empty one."""
        return array("i", self.packed(text)).tolist()

    def decode(self, ids: list[int]) -> str:
        """The labels of the arcs that ``ids`` name, joined by a space."""
        return " ".join(map(self.labels.__getitem__, ids))


def _shared_encoder(documents: DataFrame, tokenizer_file: str):
    """Compile the vocabulary once and send it to the executors; its size does not depend on data."""
    limit_batches(documents.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        return documents.sparkSession.sparkContext.broadcast(WordEncoder(file.read()))


def encode_texts(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id`` and ``token_ids`` (array of int) of every document, one row per input row.

    Null and empty texts give no tokens. ``tokenizer_file`` is read by the driver only.
    """
    encoder = _shared_encoder(documents, tokenizer_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                part = batch.slice(start, _ROWS)
                ids = [encoder.value.packed(text.as_py()) for text in part["text"]]
                ends = np.cumsum([0, *(len(one) // 4 for one in ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))
                yield pa.RecordBatch.from_arrays([part["doc_id"], lists], ["doc_id", "token_ids"])

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(encode, "doc_id long, token_ids array<int>")


def decode_tokens(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` (doc_id, token_ids) with the decoded text as column ``decoded``."""
    encoder = _shared_encoder(encoded, tokenizer_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                part = batch.slice(start, _ROWS)
                ids, ends = part["token_ids"].flatten().to_numpy().tolist(), part["token_ids"].offsets.to_numpy()
                ends = (ends - ends[0]).tolist()
                texts = [encoder.value.decode(ids[a:b]) for a, b in zip(ends, ends[1:], strict=False)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "decoded"])

    return encoded.select("doc_id", "token_ids").mapInArrow(decode, "doc_id long, token_ids array<int>, decoded string")


def token_report(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token count of every document and digests of its ids and of their decoded text."""
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return decode_tokens(encode_texts(documents, tokenizer_file), tokenizer_file).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
