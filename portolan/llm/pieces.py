"""SentencePiece encoding by prefix tables: no merge queue, linear in a text's length.

Merging pairs by score gives each prefix of a text one last token that does
not depend on what follows.  An automaton finds all vocabulary pieces that
end at a character; the one whose pair with the last token before it would
never have merged across is the prefix's last token.  Walking the table from
its end gives the ids backwards.  Tokens don't reach over the start of a
word, so tables are built once per distinct word of a task, and no text is
shuffled.
"""

from __future__ import annotations

import os
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from portolan.llm.words import slices

SPACE = "▁"
_NEVER = float("inf")


class PieceTable:
    """A vocabulary with what is needed to tell each prefix's last token."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        size = self.model.get_piece_size()
        self.pieces = [self.model.id_to_piece(i) for i in range(size)]
        self.bytes = {int(p[1:-1], 16): i for i, p in enumerate(self.pieces) if self.model.is_byte(i)}
        special = [self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i) for i in range(size)]
        # Pieces merge in the order of their cost: the best score first.
        self.cost = {p: -self.model.get_score(i) for i, p in enumerate(self.pieces) if not special[i]}
        self.crosses_words = any(SPACE in p.lstrip(SPACE) for p in self.cost)
        # The automaton gives each piece with its length and the pieces known to fit before it, or to clash with it.
        # None, which always fits, is the start or a character outside the vocabulary.
        # How the outermost token on each side of a piece grows from one character to the whole piece.
        self.left, self.right = {}, {}
        self.tested = 0
        self.words: dict[str, bytes] = {}
        self.older_words: dict[str, bytes] = {}
        self.automaton = ahocorasick.Automaton()
        for piece in sorted(self.cost, key=lambda p: (len(p) > 1, self.cost[p], len(p))):
            if self._add_growth(piece):
                self.automaton.add_word(piece, (len(piece), piece, {None}, set()))
        self.automaton.make_automaton()
        self.ids = {p: np.int32(i).tobytes() for i, p in enumerate(self.pieces) if not special[i]}

    def _add_growth(self, piece: str) -> bool:
        """Note how ``piece`` comes about; false if merging its characters never gives it."""
        if len(piece) == 1:
            self.left[piece] = self.right[piece] = [piece]
            return True
        for cut in range(1, len(piece)):
            a, b = piece[:cut], piece[cut:]
            if a in self.right and b in self.left and self._stay_apart(a, b, whole=piece):
                self.left[piece] = [*self.left[a], piece]
                self.right[piece] = [*self.right[b], piece]
                return True
        return False

    def _stay_apart(self, a: str, b: str, whole: str | None = None) -> bool:
        """Whether merging the text of ``a`` and ``b`` leaves these two tokens, or joins them last to ``whole``.

        Replays the merges next to the border in the order of their cost; of
        equal ones the leftmost comes first.
        """
        right, left, i, j = self.right[a], self.left[b], 0, 0
        while True:
            before = self.cost[right[i + 1]] if i + 1 < len(right) else _NEVER
            behind = self.cost[left[j + 1]] if j + 1 < len(left) else _NEVER
            across = self.cost.get(right[i] + left[j], _NEVER)
            if across < before and across <= behind:
                return before == behind == _NEVER and right[i] + left[j] == whole
            if before == behind == _NEVER:
                return True
            if before <= behind:
                i += 1
            else:
                j += 1

    def encode_word(self, word: str) -> bytes:
        """The ids of a normalised word as bytes of 32-bit integers."""
        last = [None] * (len(word) + 1)  # of the prefix up to each character; the place behind them is the start's
        for end, (size, piece, fits, clashes) in self.automaton.iter(word):
            if last[end] is None:
                before = last[end - size]
                if before in fits:
                    last[end] = piece
                elif before not in clashes:
                    self.tested += 1
                    if self._stay_apart(before, piece):
                        fits.add(before)
                        last[end] = piece
                    else:
                        clashes.add(before)
        found, at = [], len(word) - 1
        while at >= 0:
            piece = last[at]
            if piece is None:
                found.append(self._unknown(word[at]))
                at -= 1
            else:
                found.append(self.ids[piece])
                at -= len(piece)
        found.reverse()
        return b"".join(found)

    def _unknown(self, character: str) -> bytes:
        ids = [self.bytes[b] for b in character.encode()] if self.bytes else [self.model.unk_id()]
        return np.array(ids, np.int32).tobytes()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each text of a column without nulls."""
        words, ends = self._words(texts)
        coded = words.dictionary_encode()
        if len(self.words) > 100_000:  # words that return are taken over from one table to the next
            self.words, self.older_words = {}, self.words
        if self.tested > 1_000_000:
            for _, _, fits, clashes in self.automaton.values():
                fits.intersection_update({None})
                clashes.clear()
            self.tested = 0
        ids = []
        for word in coded.dictionary.to_pylist():
            got = self.words.get(word)
            if got is None:
                got = self.older_words.get(word) or self.encode_word(word)
                if len(word) <= 40:
                    self.words[word] = got
            ids.append(got)
        by_word = _lists(np.cumsum([0, *map(len, ids)]) // 4, pa.array(np.frombuffer(b"".join(ids), np.int32)))
        by_place = by_word.take(coded.indices)
        at = by_place.offsets.to_numpy()
        return _lists((at - at[0])[ends], by_place.flatten())

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalised words, each from its blanks to the next one's, and how many there are up to each text's end."""
        normal = pa.array(self.model.normalize(texts.to_pylist()), pa.large_string())
        offsets = np.frombuffer(normal.buffers()[1], np.int64)[:len(normal) + 1]
        data = np.frombuffer(normal.buffers()[2] or b"", np.uint8)[:offsets[-1]]
        starts = np.zeros(len(data) + 1, bool)
        if not self.crosses_words and len(data) > 3:
            a, b, c = SPACE.encode()
            blank = (data[:-2] == a) & (data[1:-1] == b) & (data[2:] == c)
            starts[:len(blank)] = blank
            starts[3:len(blank)] &= ~blank[:-3]
        starts[offsets] = True
        starts[len(data)] = True
        cuts = np.flatnonzero(starts)
        words = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int64)), normal.buffers()[2] or pa.py_buffer(b""))
        return words, np.searchsorted(cuts, offsets)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids: their pieces joined, without the blank that encoding puts first."""
        if not hasattr(self, "written"):
            self.written = pa.array([bytes([int(p[1:-1], 16)]) if self.model.is_byte(i) else p.replace(SPACE, " ").encode()
                                     for i, p in enumerate(self.pieces)], pa.large_binary())
            self.plain = np.array([p in self.cost for p in self.pieces])
        flat = ids.flatten()
        sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes)])
        pieces = self.written.take(flat)
        at = np.frombuffer(pieces.buffers()[1], np.int64)[:len(pieces) + 1]
        joined = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(at[ends].copy()), pieces.buffers()[2]])
        first = np.zeros(len(ids), np.int64)
        first[sizes > 0] = flat.to_numpy()[ends[:-1][sizes > 0]]
        blank = np.array([p.startswith(SPACE) for p in self.pieces]) & self.plain
        normal = (sizes == 0) | blank[first]
        special = ~(self.plain | np.array([self.model.is_byte(i) for i in range(len(self.pieces))]))
        if len(flat):
            holds = np.concatenate([[0], np.cumsum(special[flat.to_numpy()])])
            normal &= holds[ends[1:]] == holds[ends[:-1]]
        try:
            if not normal.all():
                raise pa.ArrowInvalid
            return pc.utf8_slice_codeunits(joined.cast(pa.large_string()), 1)
        except pa.ArrowInvalid:  # ids that no text gives: special ones, or bytes that are no text
            return pa.array([self.model.decode(x or []) for x in ids.to_pylist()], pa.large_string())


def _lists(ends: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)


@lru_cache(maxsize=1)
def _table(model: bytes) -> PieceTable:
    """The table, built once per worker process."""
    return PieceTable(model)


def encode(docs: DataFrame, model_file: str, text_col: str = "text", decoded: bool = False) -> DataFrame:
    """``docs`` with ``ids``: the tokens of each whole text, without begin or end ids.

    With ``decoded``, a column of that name holds the text that the ids decode
    to.  A null text is empty and has no ids.  Both columns replace ones of
    the same name; all other columns and repeated rows stay.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    added = {"ids": T.ArrayType(T.IntegerType())} | ({"decoded": T.StringType()} if decoded else {})
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in added])
    place, schema = kept.columns.index(text_col), T.StructType(list(kept.schema.fields))
    for name, kind in added.items():
        schema = schema.add(name, kind)
    names = schema.names

    def token_ids(batches):
        table = _table(model)
        for batch in batches:
            at = 0
            for part in slices(batch.column(place), 1 << 23):
                ids = table.encode(part)
                columns = [*batch.slice(at, len(part)).columns, ids]
                if decoded:
                    columns.append(table.decode(ids).cast(pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names)
                at += len(part)
            pa.default_memory_pool().release_unused()

    return kept.mapInArrow(token_ids, schema)


def decode(ids: Column, model_file: str) -> Column:
    """The text of a column of token ids; null for null.  Bytes that are no text give U+FFFD."""
    with open(model_file, "rb") as file:
        model = file.read()

    @F.arrow_udf("string")
    def text_of(column: pa.Array) -> pa.Array:
        return _table(model).decode(column).cast(pa.string())

    return F.when(ids.isNotNull(), text_of(ids))


def encode_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; token count and digests of the ids and of the decoded text."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    written = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encode(docs, file, decoded=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(written, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
