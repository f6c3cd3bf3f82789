"""Byte-pair encoding and decoding with a given vocabulary.

A word's tokens are found without replaying its merges. An Aho-Corasick
automaton gives the longest token that starts at each byte. The encoder walks
the word with these, accepts a token only if it can stand beside the previous
one, and otherwise tries the next shorter token or goes one token back. Two
tokens can stand side by side if no merge across their border would have come
first; these answers are kept in a table. As a place is given up at most once,
the time is linear in the word's length, and the result equals the merges'.

Decoding slices one string that holds every token's text at its offset.
"""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from alertlake.llm.batches import map_batches, split_words, take_ragged

#: Bound on the words and on the token pairs that a Python worker remembers.
CACHE_ENTRIES = 600_000

#: Below this character all letters and cases are the same in every Unicode version in use.
LATIN_END = "\u0230"


class Bpe:
    """The vocabulary of a tokenizers file whose model is BPE over bytes with
    a suffix on a word's last byte, over lower-cased text in NFC form."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        vocab, merges = parts["model"]["vocab"], parts["model"]["merges"]
        suffix = parts["model"]["end_of_word_suffix"]
        pattern = next(p["pattern"]["Regex"] for p in parts["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(pattern)
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.special_pattern = regex.compile("(" + ("|".join(map(regex.escape, self.special)) or "(?!)") + ")")
        self.rules = Tokenizer.from_str(definition)
        self.bytes_shown = {ord(shown): byte for byte, shown in byte_characters().items()}

        # A token is spelled with one character a byte; a word's last byte is
        # a character of its own, 256 higher.
        self.spelling: dict[int, str] = {}
        for byte, shown in byte_characters().items():
            self.spelling[vocab[shown]] = chr(byte)
            self.spelling[vocab[shown + suffix]] = chr(byte + 256)
        self.halves: dict[int, tuple[int, int]] = {}
        for left, right in merges:
            whole = vocab[left + right]
            self.halves[whole] = vocab[left], vocab[right]
            self.spelling[whole] = self.spelling[vocab[left]] + self.spelling[vocab[right]]
        self.merged = {pair: whole for whole, pair in self.halves.items()}

        by_spelling = {s: i for i, s in self.spelling.items()}
        self.size = [len(self.spelling.get(i, "")) for i in range(max(self.spelling) + 1)]
        #: The next shorter token that a token begins with, or -1.
        self.shorter = [
            next((by_spelling[s[:n]] for n in range(len(s) - 1, 0, -1) if s[:n] in by_spelling), -1)
            for s in (self.spelling.get(i, "") for i in range(len(self.size)))
        ]
        self.automaton = ahocorasick.Automaton()
        for spelled, token in by_spelling.items():
            self.automaton.add_word(spelled, token)
        self.automaton.make_automaton()

        texts = {i: t for t, i in chain(vocab.items(), self.special.items())}
        shown = [texts.get(i, "").encode() + b" " for i in range(max(texts) + 1)]
        self.text = np.frombuffer(b"".join(shown), np.uint8)
        self.offsets = np.concatenate(([0], np.cumsum([len(s) for s in shown])))
        numbers = [b"%d " % i for i in range(len(shown))]
        self.decimals = np.frombuffer(b"".join(numbers), np.uint8)
        self.decimal_offsets = np.concatenate(([0], np.cumsum([len(n) for n in numbers])))
        self.beside: dict[tuple[int, int], bool] = {}
        #: Tokens of the words and pre-tokens met lately, and before.
        self.known: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}

    def can_stand_beside(self, left: int, right: int) -> bool:
        """Whether the merges of both texts joined end in just these two.

        A token's id grows with the rank of the merge that made it. Going back
        in time, the later made of the two border tokens falls into its
        halves; a merge of the border pair of that moment would have come
        first if it ranks before the merge that swallowed either of them."""
        known = self.beside.get((left, right))
        if known is None:
            if len(self.beside) > CACHE_ENTRIES:
                self.beside.clear()
            known = self.beside[left, right] = self._no_merge_between(left, right)
        return known

    def _no_merge_between(self, left: int, right: int) -> bool:
        before = len(self.offsets)  # the merge across must rank below this to happen
        while True:
            if self.merged.get((left, right), before) < before:
                return False
            halves_left, halves_right = self.halves.get(left), self.halves.get(right)
            if halves_left and (left > right or not halves_right):
                before, left = left, halves_left[1]
            elif halves_right:
                # Of two merges of equal rank the one further left is made first.
                before, right = right + 1, halves_right[0]
            else:
                return True

    def remember(self, text: str, tokens: tuple[int, ...]) -> tuple[int, ...]:
        """Keep the tokens of a word or pre-token. The cache has two halves;
        once the newer is full, what the older alone holds is forgotten."""
        if len(self.known) >= CACHE_ENTRIES:
            self.older, self.known = self.known, {}
        self.known[text] = tokens
        return tokens

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        """Tokens of one pre-token."""
        known = self.known.get(piece)
        if known is None:
            known = self.older.get(piece)
            if known is None:
                raw = piece.encode().decode("latin-1")
                known = self._encode_spelled(raw[:-1] + chr(ord(raw[-1]) + 256))
            self.remember(piece, known)
        return known

    def _encode_spelled(self, spelled: str) -> tuple[int, ...]:
        # As long as the longest tokens can stand side by side, they are it.
        tokens = [token for _, token in self.automaton.iter_long(spelled)]
        beside = self.beside
        for place, pair in enumerate(zip(tokens, tokens[1:]), 1):
            if not (beside[pair] if pair in beside else self.can_stand_beside(*pair)):
                return self._backtrack(spelled, tokens[:place], tokens[place])
        return tuple(tokens)

    def _backtrack(self, spelled: str, tokens: list[int], token: int) -> tuple[int, ...]:
        """Go on after ``tokens``, which ``token`` can't follow."""
        size, shorter, beside = self.size, self.shorter, self.beside
        length = len(spelled)
        longest = [0] * (length + 1)
        for end, found in self.automaton.iter(spelled):
            longest[end + 1 - size[found]] = found  # longer ones end later
        given_up = set()
        at = sum([size[t] for t in tokens])
        token = shorter[token]
        while at < length:
            if token < 0:
                given_up.add(at)
                token = tokens.pop()
                at -= size[token]
                token = shorter[token]
                continue
            end = at + size[token]
            if end not in given_up and (
                not tokens or (beside[pair] if (pair := (tokens[-1], token)) in beside else self.can_stand_beside(*pair))
            ):
                tokens.append(token)
                at, token = end, longest[end]
            else:
                token = shorter[token]
        return tuple(tokens)

    def encode_word(self, word: str) -> tuple[int, ...]:
        """Tokens of a run of text without ASCII white space."""
        known = self.known.get(word)
        if known is None:
            known = self.older.get(word)
            if known is not None:
                pass
            elif word.isascii() and word[:-1].isalpha():
                plain = word.lower()
                if plain == word and word.isalpha():
                    return self.encode_piece(word)
                known = self.encode_piece(plain) if word.isalpha() else self.encode_piece(plain[:-1]) + self.encode_piece(plain[-1])
            else:
                known = self._encode_mixed(word)
            self.remember(word, known)
        return known

    def _encode_mixed(self, word: str) -> tuple[int, ...]:
        tokens: list[int] = []
        for part in self.special_pattern.split(word):
            if part in self.special:
                tokens.append(self.special[part])
            elif part and max(part) < LATIN_END:
                for piece in self.pieces.findall(unicodedata.normalize("NFC", part).lower()):
                    tokens += self.encode_piece(piece)
            elif part:
                # Which characters are letters depends on the Unicode version,
                # so other scripts are cut by the tokenizer's own rules.
                plain = self.rules.normalizer.normalize_str(part)
                for shown, _ in self.rules.pre_tokenizer.pre_tokenize_str(plain):
                    raw = shown.translate(self.bytes_shown)
                    tokens += self._encode_spelled(raw[:-1] + chr(ord(raw[-1]) + 256))
        return tuple(tokens)

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all texts in a row, and where each text's tokens begin
        (with the end of the last)."""
        words = split_words(texts)
        coded = [self.encode_word(w) for w in words.distinct.to_numpy(zero_copy_only=False)]
        lengths = np.fromiter(map(len, coded), np.int64, len(coded))
        flat = np.fromiter(chain.from_iterable(coded), np.uint32, int(lengths.sum()))
        starts = np.cumsum(lengths) - lengths
        tokens = take_ragged(flat, starts[words.codes], lengths[words.codes])
        ends = np.concatenate(([0], np.cumsum(lengths[words.codes])))
        return tokens, ends[words.bounds]

    def decode(self, tokens: np.ndarray) -> bytes:
        """The tokens' texts joined by one space, in UTF-8."""
        starts = self.offsets[tokens]
        return take_ragged(self.text, starts, self.offsets[tokens.astype(np.int64) + 1] - starts)[:-1].tobytes()


def byte_characters() -> dict[int, str]:
    """The visible character that stands for each byte in vocabulary files, in
    the order of the base tokens: printable Latin-1 characters stand for
    themselves, the others follow from 256."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def load_bpe(definition: str) -> Bpe:
    """The encoder of a tokenizers file's content, built once per worker."""
    return Bpe(definition)


def read_definition(path: str) -> str:
    """Content of a tokenizers file, read where the job is started and sent
    with its tasks (a few MB)."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``tokens`` (array of int) of every text; an empty or
    NULL text has no tokens. ``tokenizer`` is the path of a tokenizers file."""
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer))

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens, bounds = load_bpe(definition.value).encode_texts(batch.column("text"))
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(tokens, pa.int32()))
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "tokens"])

    return map_batches(docs.select("doc_id", F.col("text").cast("string")), encode, "doc_id bigint, tokens array<int>")


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``text`` of rows with ``tokens``: the tokens' texts,
    joined by one space. NULL tokens give an empty text."""
    definition = encoded.sparkSession.sparkContext.broadcast(read_definition(tokenizer))

    def decode(batch: pa.RecordBatch) -> pa.RecordBatch:
        bpe = load_bpe(definition.value)
        lists = batch.column("tokens")
        values, bounds = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
        texts = [bpe.decode(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "text"])

    rows = encoded.select("doc_id", F.coalesce("tokens", F.array().cast("array<int>")).alias("tokens"))
    return map_batches(rows, decode, "doc_id bigint, text string")


def digest_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, and SHA-256 digests of every text's tokens
    (``ids_sha256``: decimal, joined by one space) and of the text decoded from
    them (``decoded_sha256``). Equal to a digest of ``encode_documents`` and
    ``decode_documents``, without sending tokens and texts back."""
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer))

    def digest(batch: pa.RecordBatch) -> pa.RecordBatch:
        bpe, rows = load_bpe(definition.value), []
        tokens, bounds = bpe.encode_texts(batch.column("text"))
        for a, b in zip(bounds[:-1], bounds[1:]):
            own = tokens[a:b]
            decimal = take_ragged(bpe.decimals, bpe.decimal_offsets[own], bpe.decimal_offsets[own + np.uint32(1)] - bpe.decimal_offsets[own])
            rows.append((len(own), sha256(decimal[:-1].tobytes()).hexdigest(), sha256(bpe.decode(own)).hexdigest()))
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.string()))]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return map_batches(docs.select("doc_id", "text"), digest, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
