"""Byte-level BPE encoding that computes shared word prefixes once.

The encoding of a word under byte-pair merges can be built from the left: with
every prefix goes the last token of that prefix's encoding, and the token ending
at the next byte is the one vocabulary entry that fits behind such a state.  A
token fits behind another if merging their joined bytes yields just these two.

The distinct words of a batch, sorted by their bytes, are the words of a trie in
depth-first order: each word keeps the states of the bytes it shares with the
one before and computes only the rest.

Only distinct words pass through Python.  Cutting texts at their spaces, numbering
the distinct pieces and laying the ids of the pieces end to end are Arrow
operations over whole batches, and so is decoding.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from roadwatch.llm.common import in_parts

#: How byte-level BPE vocabularies cut a text into words.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same for text up to U+024F, whose numbers and white space are few enough to
#: list; the standard library's patterns are several times as fast.
LATIN_NUMBERS, LATIN_SPACES = "0-9²³¹¼½¾", "\t-\r \x85\xa0"
LATIN_SPLIT_PATTERN = (
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W_{LATIN_NUMBERS}]+| ?[{LATIN_NUMBERS}]+| ?(?:[^\w{LATIN_SPACES}]|_)+"
    rf"|[{LATIN_SPACES}]+(?![^{LATIN_SPACES}])|[{LATIN_SPACES}]+"
)
#: Characters outside these ranges may be letters or numbers in one version of
#: Unicode only; the tokenizer library's own splitter then decides.
SETTLED = r"[^\x00-ԯ -⁯　-鿿가-힣]"
#: Texts in which a space meets other white space, or that hold a NUL.  All others can be
#: cut before each space without changing how the parts are cut into words.
LOOSE = r" [\s\v\x{85}\pZ]|[\s\v\x{85}\pZ] |[\s\v\x{85}\pZ]\z|\x00"
#: Encodings and pairs of tokens a Python worker remembers between batches.  These
#: bound memory: what is not remembered is worked out again.
PIECES_KEPT = 500_000
PAIRS_KEPT = 500_000
#: Characters of text encoded at a time within a batch.
CHARS_AT_ONCE = 4_000_000


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files:
    itself where printable, else the next from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


def _ends(lengths: np.ndarray) -> pa.Array:
    """Offsets of lists of these lengths laid end to end."""
    return pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32))


def _spelled_out(lists: pa.ListArray, parts: pa.ListArray) -> pa.ListArray:
    """Each list of numbers with the list that ``parts`` holds for every number in
    its place."""
    taken = parts.take(lists.values)
    return pa.ListArray.from_arrays(taken.offsets.take(lists.offsets), taken.values)


class ByteBPE:
    """Encoder and decoder of a byte-level BPE vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        as_byte = _byte_characters()
        to_bytes = lambda token: bytes(as_byte[c] for c in token)
        self.ids = {to_bytes(token): i for token, i in spec["model"]["vocab"].items()}
        self.added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        merges = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.ranks = {(to_bytes(a), to_bytes(b)): rank for rank, (a, b) in enumerate(merges)}
        # the merge that makes a token: its rank, and the token's second or first part
        self.made = {a + b: (rank, b) for (a, b), rank in self.ranks.items()}
        self.made_from = {a + b: (rank, a) for (a, b), rank in self.ranks.items()}
        by_id = {i: token for token, i in self.ids.items()}
        by_id |= {i: content.encode() for content, i in self.added.items()}
        #: The bytes of every id, and nothing for one more.
        self.tokens = [by_id.get(i, b"") for i in range(max(by_id) + 2)]
        self.token_bytes = pa.array(self.tokens, pa.binary())
        self.fitting: dict[int, bool] = {}  # by the two ids
        self._forget_pieces()
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._split_latin = re.compile(LATIN_SPLIT_PATTERN).findall
        self._is_latin = re.compile(r"[\x00-\u024f]*").fullmatch
        contents = "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True)))
        self._cut_added = regex.compile(f"({contents})").split
        self._unsettled = regex.compile(SETTLED).search
        self._library_split = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)

    def _forget_pieces(self) -> None:
        self.pieces: dict[str, int] = {}  # place of each piece's ids in piece_ids
        self.piece_ids = pa.array([], pa.list_(pa.int32()))

    def _fits(self, before: bytes, token: bytes) -> bool:
        """Whether ``token`` stays whole behind ``before``: no merge across their
        border comes before the merges that build the two.

        Goes back in time from the finished tokens, undoing the later merge each
        time, and looks at the pair that then meets at the border.  Of equal
        merges the left one is done first.
        """
        left, right = before, token
        left_until = right_until = len(self.ranks)
        while True:
            across = self.ranks.get((left, right), len(self.ranks))
            if across < left_until and across <= right_until and across < len(self.ranks):
                return False
            left_made, left_end = self.made.get(left, (-1, b""))
            right_made, right_start = self.made_from.get(right, (-1, b""))
            if left_made > right_made:
                left, left_until = left_end, left_made
            elif right_made >= 0:
                right, right_until = right_start, right_made
            else:
                return True

    def encode_words(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Encodings of distinct words, found in depth-first order of their trie."""
        if len(self.fitting) > PAIRS_KEPT:
            self.fitting.clear()
        fitting, id_of, tokens = self.fitting.get, self.ids.get, self.tokens
        encodings = {}
        last: list[int] = []  # last[i]: last token of the encoding of i + 1 bytes
        previous = b""
        for word, text in sorted([(text.encode(), text) for text in words]):
            shared = 0
            for a, b in zip(previous, word):
                if a != b:
                    break
                shared += 1
            del last[shared:]
            for end in range(shared + 1, len(word) + 1):
                # just one token fits, so the order of trying is free
                start = end - 1
                while True:
                    token = id_of(word[start:end])
                    if token is not None:
                        if not start:
                            break
                        pair = last[start - 1] << 32 | token
                        fits = fitting(pair)
                        if fits is None:
                            fits = self.fitting[pair] = self._fits(tokens[last[start - 1]], tokens[token])
                        if fits:
                            break
                    start -= 1
                last.append(token)
            found, end = [], len(word)
            while end:
                found.append(last[end - 1])
                end -= len(tokens[found[-1]])
            found.reverse()
            encodings[text] = found
            previous = word
        return encodings

    def _words(self, piece: str) -> list[str]:
        """The words of a text or piece; added tokens stay whole."""
        if piece[piece[:1] == " " :].isalpha() and (piece.isascii() or not self._unsettled(piece)):
            return [piece]
        words = []
        for part in self._cut_added(piece) if self.added else [piece]:
            if part in self.added:
                words.append(part)
            elif self._is_latin(part):
                words += self._split_latin(part)
            elif not self._unsettled(part):
                words += self._split(part)
            else:
                words += [part[a:b] for _, (a, b) in self._library_split.pre_tokenize_str(part)]
        return words

    def _cut(self, texts: pa.Array) -> pa.ListArray:
        """Pieces of each text that are cut into words independently of each other.

        Each single space starts one.  Texts where that is not safe, and those with
        added tokens, are cut into their words right away.
        """
        loose = pc.match_substring_regex(texts, LOOSE)
        for content in self.added:
            loose = pc.or_(loose, pc.match_substring(texts, content))
        spaced = pc.replace_substring(texts.filter(pc.invert(loose)), " ", "\0 ")
        cut = pc.split_pattern(spaced, "\0")
        if not pc.any(loose).as_py():
            return cut
        whole = pa.array([self._words(text) for text in texts.filter(loose).to_pylist()], cut.type)
        order = np.argsort(np.asarray(loose), kind="stable")
        return pa.concat_arrays([cut, whole]).take(pa.array(np.argsort(order)))

    def _remember(self, pieces: list[str]) -> None:
        """Work out the ids of distinct pieces not seen before."""
        words = [self._words(piece) for piece in pieces]
        place = dict.fromkeys(word for found in words for word in found)
        encodings = self.encode_words(place.keys() - self.added.keys())
        encodings |= {content: [i] for content, i in self.added.items()}
        found = [encodings[word] for word in place]
        flat = np.fromiter((i for ids in found for i in ids), np.int32)
        word_ids = pa.ListArray.from_arrays(_ends([len(ids) for ids in found]), pa.array(flat))
        place = {word: i for i, word in enumerate(place)}
        flat = np.fromiter((place[word] for found in words for word in found), np.int32)
        rows = pa.ListArray.from_arrays(_ends([len(found) for found in words]), pa.array(flat))
        self.pieces.update(zip(pieces, range(len(self.pieces), len(self.pieces) + len(pieces)), strict=True))
        self.piece_ids = pa.concat_arrays([self.piece_ids, _spelled_out(rows, word_ids)])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; the texts hold no null."""
        cut = self._cut(texts)
        numbered = cut.values.dictionary_encode()
        distinct = numbered.dictionary.to_pylist()
        new = [piece for piece in distinct if piece not in self.pieces]
        if len(self.pieces) + len(new) > PIECES_KEPT:
            self._forget_pieces()
            new = distinct
        self._remember(new)
        places = pa.array(np.fromiter(map(self.pieces.__getitem__, distinct), np.int32, len(distinct)))
        return _spelled_out(pa.ListArray.from_arrays(cut.offsets, places.take(numbered.indices)), self.piece_ids)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids, null for null.  Ids outside the vocabulary
        stand for nothing, and bytes that are no UTF-8 for U+FFFD."""
        flat = np.asarray(ids.flatten().fill_null(-1))
        known = (flat >= 0) & (flat < len(self.tokens))
        parts = self.token_bytes.take(pa.array(np.where(known, flat, len(self.tokens) - 1)))
        starts = pa.Array.from_buffers(pa.int32(), len(parts) + 1, [None, parts.buffers()[1]])
        lengths = np.asarray(pc.list_value_length(ids).fill_null(0))
        bounds = starts.take(_ends(lengths))
        joined = pa.Array.from_buffers(pa.binary(), len(ids), [None, bounds.buffers()[1], parts.buffers()[2]])
        try:
            texts = joined.cast(pa.string())
        except pa.ArrowInvalid:
            texts = pa.array([text.decode("utf-8", "replace") for text in joined.to_pylist()], pa.string())
        return pc.if_else(ids.is_valid(), texts, None)


@lru_cache(maxsize=2)
def _loaded(path: str) -> ByteBPE:
    return ByteBPE(path)


def _encoded(bpe: ByteBPE, texts: pa.Array) -> pa.ListArray:
    """The ids of each text; a null text is an empty one."""
    return pa.concat_arrays([bpe.encode(part) for part in in_parts(texts, CHARS_AT_ONCE)])


def _shipped(spark: SparkSession, path: str) -> str:
    """Hand the vocabulary file to every executor; its name there."""
    spark.sparkContext.addFile(path)
    return path.rstrip("/").rsplit("/", 1)[-1]


def encode_documents(docs: DataFrame, vocabulary_path: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with the ids of the whole text in ``ids_col``, which replaces a
    column of that name.  Null and empty texts have no ids."""
    vocabulary = _shipped(docs.sparkSession, vocabulary_path)

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        return _encoded(_loaded(SparkFiles.get(vocabulary)), texts)

    return docs.withColumn(ids_col, encoded(text_col))


def decode_documents(docs: DataFrame, vocabulary_path: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """``docs`` with the text of the ids in ``text_col``, which replaces a column
    of that name; null for null."""
    vocabulary = _shipped(docs.sparkSession, vocabulary_path)

    @F.arrow_udf("string")
    def decoded(ids: pa.Array) -> pa.Array:
        return _loaded(SparkFiles.get(vocabulary)).decode(ids)

    return docs.withColumn(text_col, decoded(ids_col))


def round_trip(docs: DataFrame, vocabulary_path: str, text_col: str = "text", coded_col: str = "coded") -> DataFrame:
    """``docs`` with a struct of the ``ids`` of the whole text and the text ``decoded``
    from them, to check a vocabulary.

    Both come from one pass: a decoder reading the column of an encoder would make
    Spark run the encoder once for each.
    """
    vocabulary = _shipped(docs.sparkSession, vocabulary_path)

    @F.arrow_udf("ids array<int>, decoded string")
    def coded(texts: pa.Array) -> pa.Array:
        bpe = _loaded(SparkFiles.get(vocabulary))
        ids = _encoded(bpe, texts)
        return pa.StructArray.from_arrays([ids, bpe.decode(ids)], ["ids", "decoded"])

    return docs.withColumn(coded_col, coded(text_col))
