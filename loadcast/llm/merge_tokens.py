"""Encoding with a merge-based SentencePiece model through a table of prefixes.

For a merge vocabulary every prefix of a word has exactly one encoding, so a
prefix is described by its last token alone.  An automaton lists the pieces
that end at each position; the one that may follow the last token of the
prefix before it is stored, and the ids are read backwards from the end.  The
work grows with the length of the word, however long it is.
"""

from __future__ import annotations

import hashlib
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loadcast.llm.text_batches import WordCache, slices
from loadcast.session import ship_package
from loadcast.sources.tables import read_table

SPACE = "▁"


class PrefixEncoder:
    """Ids and text of a byte-fallback merge model with identity normalization."""

    def __init__(self, path: str):
        import ahocorasick
        import re

        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.vocab_size()
        self.bos, self.eos = model.bos_id(), model.eos_id()
        self.pieces = [model.id_to_piece(k) for k in range(size)]
        self.bytes = {int(self.pieces[k][3:5], 16): k for k in range(size) if model.is_byte(k)}
        usable = [k for k in range(size) if not (model.is_byte(k) or model.is_control(k) or model.is_unknown(k))]
        self.ids = {self.pieces[k]: k for k in usable}
        #: Merges happen in this order: best score first.
        self.rank = {k: -model.get_score(k) for k in usable}
        self.parts: dict[int, tuple[int, int] | None] = {}
        self.follows: dict[tuple[int, int], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for piece in sorted(self.ids, key=len):
            k = self.ids[piece]
            if len(piece) == 1:
                self.parts[k] = None
            elif halves := self._halves(piece):
                self.parts[k] = halves
            else:
                continue  # merging never ends in this piece
            self.automaton.add_word(piece, (len(piece), k))
        self.automaton.make_automaton()
        self.segments = re.compile(" +[^ ]*").findall
        self.words = WordCache(lambda words: [np.array(self.encode_word(w), "<u4").tobytes() for w in words])
        self.is_byte = np.zeros(size, bool)
        self.is_byte[list(self.bytes.values())] = True
        self.surface = np.array([p.replace(SPACE, " ") for p in self.pieces], object)
        self.surface[[self.bos, self.eos]] = ""
        self.value = {k: v for v, k in self.bytes.items()}

    def _halves(self, piece: str) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``piece``, or None if merging its characters ends elsewhere."""
        for cut in range(1, len(piece)):
            left, right = self.ids.get(piece[:cut]), self.ids.get(piece[cut:])
            if left in self.parts and right in self.parts and self._apart(left, right, self.rank[self.ids[piece]]):
                return left, right
        return None

    def _apart(self, left: int, right: int, until: float = float("inf")) -> bool:
        """Whether no merge better than ``until`` joins the end of ``left`` with the start of ``right``.

        The merges that made both tokens are undone from the last to the first.
        At each time the two tokens at the border must have no merge that
        would have come before the next one inside them; of equal merges the
        leftmost comes first.
        """
        pieces, ids, rank, parts = self.pieces, self.ids, self.rank, self.parts
        first_wins = False  # whether an equal merge across the border comes first
        while True:
            joined = ids.get(pieces[left] + pieces[right])
            if joined is not None and (rank[joined] < until or first_wins and rank[joined] == until):
                return False
            made_left = rank[left] if parts[left] else -1.0
            made_right = rank[right] if parts[right] else -1.0
            if made_left < 0 and made_right < 0:
                return True
            if made_left > made_right:
                until, left, first_wins = made_left, parts[left][1], False
            else:
                until, right, first_wins = made_right, parts[right][0], True

    def encode_word(self, word: str) -> list[int]:
        """Ids of a word with its leading spaces (as ``SPACE``)."""
        last: list[tuple[int, int] | None] = [None] * (len(word) + 1)
        follows = self.follows
        for end, (size, token) in self.automaton.iter(word):
            end += 1
            if last[end] is not None:
                continue
            before = last[end - size]
            if before is not None:
                known = follows.get(key := (before[1], token))
                if known is None:
                    if len(follows) > 1_000_000:
                        follows.clear()
                    known = follows[key] = self._apart(*key)
                if not known:
                    continue
            # Without a token before it, the piece starts the word or follows a character outside the vocabulary.
            last[end] = (size, token)
        ids, at = [], len(word)
        while at:
            if last[at] is None:
                at -= 1
                ids.extend(self.bytes[b] for b in reversed(word[at].encode()))
            else:
                size, token = last[at]
                ids.append(token)
                at -= size
        return ids[::-1]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of whole texts with begin and end ids."""
        split = []
        for text in texts:
            text = text.replace(SPACE, " ")
            if not text:
                split.append([])
            elif "  " in text or text[0] == " ":
                split.append([w.replace(" ", SPACE) for w in self.segments(" " + text)])
            else:
                split.append([SPACE + w for w in text.split(" ")])
        ends = [np.array([k], "<u4").tobytes() for k in (self.bos, self.eos)]
        return [np.frombuffer(b"".join([ends[0], *words, ends[1]]), "<u4") for words in self.words.of(split)]

    def decode(self, ids: np.ndarray) -> str:
        """Text of ``ids``: runs of byte tokens become characters, and the first space is dropped."""
        parts = self.surface[ids].tolist()
        if self.is_byte[ids].any():
            at = np.flatnonzero(self.is_byte[ids])
            for run in np.split(at, np.flatnonzero(np.diff(at) > 1) + 1):
                found = bytes(self.value[k] for k in ids[run].tolist())
                parts[run[0]:run[-1] + 1] = [found.decode("utf-8", "replace")] + [""] * (len(run) - 1)
        return "".join(parts).removeprefix(" ")


@lru_cache(maxsize=1)
def _encoder(path: str) -> PrefixEncoder:
    return PrefixEncoder(path)


def token_digests(docs: DataFrame, model_file: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document the number of ids and the SHA-256 of the ids and of the text decoded from them.

    A null text counts as empty: it has only the begin and end ids.
    """
    ship_package(docs.sparkSession)

    def digest(batches):
        model = _encoder(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], model_file))
        sha = lambda data: hashlib.sha256(data).hexdigest()
        for batch in slices(batches):
            ids = model.encode([text or "" for text in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(x) for x in ids], pa.int64()), pa.array([sha(x.tobytes()) for x in ids], pa.string()),
                 pa.array([sha(model.decode(x).encode()) for x in ids], pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every whole document encoded and decoded again."""
    return token_digests(read_table(spark, tables, "documents"), "piece_bpe_32k.model")
