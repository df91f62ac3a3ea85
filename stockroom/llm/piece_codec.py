"""SentencePiece encoding for merge-type (BPE) vocabularies.

Symbols begin as single characters.  An agenda holds every adjacent pair whose
joined text is a piece, best score first and leftmost among equals; pairs are
merged from it until none is left.  Texts are cut beforehand where no piece can span,
and each distinct part is merged once for many texts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.text_arrays import SpanIds

SPACE = "▁"  # stands for a blank inside pieces
CACHED_PARTS = 200_000
ROWS_AT_ONCE = 1000


class PieceCodec:
    """Encodes as ``sentencepiece`` does, without begin or end ids, and decodes."""

    def __init__(self, model_file: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        lib, all_ids = self.library, range(self.library.vocab_size())
        plain = [i for i in all_ids if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i))]
        self.ids = {lib.id_to_piece(i): i for i in plain}
        order = {score: n for n, score in enumerate(sorted({lib.get_score(i) for i in plain}, reverse=True))}
        self.rank = {piece: order[lib.get_score(i)] for piece, i in self.ids.items()}
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if any("\n" in piece or SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("pieces that span words are not supported")
        # Marks that follow a letter in no piece: a word may be cut there.
        marks = set(",.!?;:)|%$&*") - {b for piece in self.ids for a, b in zip(piece, piece[1:]) if a.isalpha()}
        behind_letters = rf"|(?<=[^\W\d_])(?=[{re.escape(''.join(sorted(marks)))}])" if marks else ""
        self.cuts = re.compile(rf"(?<=\n)|(?=\n){behind_letters}")
        self.newline = lib.encode("\n")
        self.parts: dict[str, tuple[int, ...]] = {}
        # White space that some piece has behind another character, as in ".\r".
        inner = {b for piece in self.ids for a, b in zip(piece, piece[1:]) if b in "\t\v\f\r" and not a.isspace()}
        self.spans = SpanIds(self._encode_new, "".join(inner))

    def merge(self, part: str) -> list[int]:
        """The ids of one part, by the agenda of adjacent symbol pairs."""
        rank, size = self.rank, len(part)
        symbols: list[str | None] = list(part)
        after = list(range(1, size + 1))
        before = list(range(-1, size - 1))
        # An entry is one number: the pair's rank, then its place.
        agenda = [rank[pair] * size + i for i, pair in enumerate(map(add, part, part[1:])) if pair in rank]
        heapify(agenda)
        while agenda:
            best, i = divmod(heappop(agenda), size)
            if (left := symbols[i]) is None or (j := after[i]) == size or rank.get(pair := left + symbols[j]) != best:
                continue  # one of the two has been merged meanwhile
            symbols[i], symbols[j], after[i] = pair, None, (k := after[j])
            if k < size:
                before[k] = i
                if (longer := pair + symbols[k]) in rank:
                    heappush(agenda, rank[longer] * size + i)
            if (h := before[i]) >= 0 and (longer := symbols[h] + pair) in rank:
                heappush(agenda, rank[longer] * size + h)
        out: list[int] = []
        for symbol in symbols:
            if symbol is not None:
                known = self.ids.get(symbol)
                out += [known] if known is not None else [self.bytes[b] for b in symbol.encode()]
        return out

    def _encode_new(self, words: list[str]) -> Iterator[tuple[int, ...]]:
        """Encode new words and hold them against the library, all in one call."""
        if len(self.parts) > CACHED_PARTS:
            self.parts.clear()
        parts = self.parts
        pieces = [[p for p in self.cuts.split(word.replace(" ", SPACE)) if p] for word in words]
        new = [part for part in set().union(*pieces) if part not in parts and part != "\n"]
        for part in new:
            parts[part] = tuple(self.merge(part))
        # A line break is a part of its own, so it separates the parts in one text.
        expected = self.library.encode("\n" + "\n".join(new).replace(SPACE, " ")) if new else self.newline
        ours = self.newline[:-1]
        for part in new:
            ours.append(self.newline[-1])
            ours += parts[part]
        if new and ours != expected:
            raise ValueError("the merge agenda and the sentencepiece library disagree")
        parts["\n"] = tuple(self.newline[-1:])
        return (tuple(i for p in ps for i in parts[p]) if len(ps) != 1 else parts[ps[0]] for ps in pieces)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; blanks are kept, and one is put before each text that
        is not empty.  Null texts are empty."""
        texts = pc.replace_substring(texts.fill_null("").cast(pa.large_string()), SPACE, " ")
        spaced = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(
            pa.scalar("", pa.large_string()), texts, pa.scalar(" ", pa.large_string())))
        for _, ids, offsets in self.spans.blocks(spaced):
            yield from np.split(ids, offsets[1:-1])

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids)


@lru_cache(maxsize=1)
def shared_codec(model_file: str) -> PieceCodec:
    """One codec for each Python worker, so that later tasks know the words of earlier ones."""
    return PieceCodec(model_file)


def encode_pieces(df: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, ids) for every row of ``df``; null and empty texts have no ids."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared_codec(model_file)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(at, ROWS_AT_ONCE)
                yield pa.RecordBatch.from_arrays(
                    [rows[0], pa.array(codec.encode(rows[1]), pa.list_(pa.int32()))], names=[key, "ids"])
    return df.select(F.col(key).cast("long").alias(key), text).mapInArrow(encode, f"{key} long, ids array<int>")


def round_trip_digests(df: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_tokens, ids_sha256, decoded_sha256) for every row of ``df``.

    Encodes each text and decodes its ids in the same task, so ids need not travel:
    ids_sha256 digests the decimal ids joined by commas, decoded_sha256 the decoded text.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared_codec(model_file)
        sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
        for batch in batches:
            sizes, encoded, decoded = [], [], []
            for ids in map(np.ndarray.tolist, codec.encode(batch[1])):
                sizes.append(len(ids))
                encoded.append(sha(",".join(map(str, ids))))
                decoded.append(sha(codec.decode(ids)))
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(sizes, pa.int64()), pa.array(encoded), pa.array(decoded)],
                                             names=[key, "n_tokens", "ids_sha256", "decoded_sha256"])
    return df.select(F.col(key).cast("long").alias(key), text).mapInArrow(
        digest, f"{key} long, n_tokens long, ids_sha256 string, decoded_sha256 string")
