"""Byte-pair encoding of a corpus through its table of distinct words.

Texts are split at blanks, line breaks and the ends of sentences.  No token
crosses them, so a text's ids are the ids of its words, one after the other.  Spark counts the words of
the whole corpus and encodes those that return once each; a bounded table of
the most frequent ones travels to all tasks.  A task looks its distinct words
up there, adds those that are missing, once each, and puts the ids back by
position, so no text is shuffled.  Ids go back to text through the
vocabulary's table of pieces.
"""

from __future__ import annotations

import os
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from portolan.llm.tables import saved
from portolan.llm.words import slices

_IDS = pa.list_(pa.int32())


#: Letters that are one letter in lower case too, unlike İ, whose dot above would join what follows.
_PLAIN = "A-Za-zÀ-ÖØ-öø-įı-ſА-я"


def _split(texts: pa.Array) -> pa.Array:
    """The words of each text, as lists; a dot or comma behind a plain letter starts a word of its own."""
    texts = pc.replace_substring_regex(texts, f"([{_PLAIN}])([.,])", r"\1 \2")
    return pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")


@lru_cache(maxsize=1)
def _model(tokenizer: bytes) -> Tokenizer:
    """The tokenizer, built once per worker process and not once per task.

    Spark runs a task on every core, so threads of its own would only take memory.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    model = Tokenizer.from_buffer(tokenizer)
    model.no_truncation()
    model.no_padding()
    return model


def _release() -> None:
    """Give memory that Arrow, numpy and the tokenizer have freed back to the system.

    A worker process lives on from task to task and from job to job; it would keep what its largest batch took.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _word_ids(model: Tokenizer, words: pa.Array) -> pa.Array:
    """Token ids of each word, a bounded number of words at a time."""
    parts = [pa.array([x.ids for x in model.encode_batch_fast(words[i:i + 10_000].to_pylist(), add_special_tokens=False)], _IDS)
             for i in range(0, len(words), 10_000)]
    return pa.concat_arrays([pa.array([], _IDS), *parts])


def _count_words(batches):
    """(word, n) of a task's texts, in pieces of a bounded number of words."""
    _release()
    counts = Counter()
    for batch in batches:
        for part in slices(batch.column("text")):
            found = _split(part).flatten().value_counts()
            counts.update(dict(zip(found.field(0).to_pylist(), found.field(1).to_pylist(), strict=True)))
            del found
            _release()
            if len(counts) > 150_000:
                yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})
                counts.clear()
    yield pa.RecordBatch.from_pydict({"word": pa.array(list(counts), pa.string()),
                                      "n": pa.array(list(counts.values()), pa.int64())})


def word_table(spark: SparkSession, texts: DataFrame, tokenizer: bytes, most: int, max_chars: int = 32) -> pa.Table:
    """``word`` and its token ``ids`` for the words that ``texts.text`` holds most often.

    Words that occur once gain nothing from a shared table.  At most ``most``
    words are returned, none longer than ``max_chars``.
    """
    def encode(batches):
        model = _model(tokenizer)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("word"), _word_ids(model, batch.column("word"))], ["word", "ids"])

    counts = saved(spark, texts.mapInArrow(_count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
                   .where((F.col("n") > 1) & (F.length("word") <= max_chars)), "bpe")
    # Whole steps of an eighth of a power of two are taken, from the most frequent down.
    step = F.floor(F.log2("n") * 8)
    total, cut = 0, None
    for at, n in sorted(((r.step, r["count"]) for r in counts.groupBy(step.alias("step")).count().collect()), reverse=True):
        total += n
        if total > most:
            break
        cut = at
    chosen = counts.where(F.lit(False) if cut is None else step >= cut)
    return chosen.mapInArrow(encode, "word string, ids array<int>").toArrow()


def encode(spark: SparkSession, docs: DataFrame, tokenizer_file: str, text_col: str = "text",
           frequent: int = 1 << 18, decoded: bool = False) -> DataFrame:
    """``docs`` with ``ids``: the tokens of each whole text, without special tokens added.

    With ``decoded``, a column of that name holds the text that the ids decode
    to.  A null text is empty and has no ids.  Special tokens that a text
    itself spells are encoded as such, as the tokenizer does.  Both columns
    replace ones of the same name.  The table of words sent to every task has
    at most ``frequent`` rows, and a task lets it grow to twice that.
    """
    with open(tokenizer_file, "rb") as file:
        tokenizer = file.read()
    table = word_table(spark, docs.select(F.col(text_col).alias("text")), tokenizer, frequent).combine_chunks()
    known = spark.sparkContext.broadcast((table["word"].cast(pa.large_string()).combine_chunks(),
                                          table["ids"].cast(_IDS).combine_chunks()))

    def token_ids(batches):
        _release()
        model = _model(tokenizer)
        pieces = _pieces(model) if decoded else None
        held, ids = known.value

        def encoded(part: pa.Array) -> pa.Array:
            nonlocal held, ids
            words = _split(part)
            coded = words.flatten().dictionary_encode()
            if len(held) > 2 * frequent:
                held, ids = known.value
            row = pc.index_in(coded.dictionary, held)
            new = coded.dictionary.filter(row.is_null())
            row = pc.replace_with_mask(row, row.is_null(), pa.array(np.arange(len(held), len(held) + len(new)), pa.int32()))
            held, ids = pa.concat_arrays([held, new]), pa.concat_arrays([ids, _word_ids(model, new)])
            by_word = ids.take(row.take(coded.indices))
            ends = by_word.offsets.to_numpy()[words.offsets.to_numpy() - words.offsets[0].as_py()]
            return pa.ListArray.from_arrays(pa.array(ends - ends[0], pa.int32()), by_word.flatten())

        for batch in batches:
            at = 0
            for part in slices(batch.column(place), 1 << 20):
                found = encoded(part)
                columns = [*batch.slice(at, len(part)).columns, found] + ([_joined(found, pieces)] if decoded else [])
                yield pa.RecordBatch.from_arrays(columns, names)
                at += len(part)
                del found, columns
                _release()

    added = {"ids": T.ArrayType(T.IntegerType())} | ({"decoded": T.StringType()} if decoded else {})
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in added])
    place, names = kept.columns.index(text_col), [*kept.columns, *added]
    schema = T.StructType(list(kept.schema.fields))
    for name, kind in added.items():
        schema = schema.add(name, kind)
    return kept.mapInArrow(token_ids, schema)


def _pieces(model: Tokenizer) -> pa.Array:
    """The vocabulary's table of pieces, in the order of their ids."""
    if model.decoder is not None:
        raise ValueError("only vocabularies whose pieces are joined by blanks can be decoded")
    return pa.array([model.id_to_token(i) for i in range(model.get_vocab_size())], pa.string())


def _joined(ids: pa.Array, pieces: pa.Array) -> pa.Array:
    """The pieces of each list of ids, joined by blanks."""
    ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())])
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pieces.take(ids.flatten())), " ")


def decode(ids: Column, tokenizer_file: str) -> Column:
    """The text of a column of token ids: their pieces joined by blanks; null for null.

    An id outside the vocabulary is an error.
    """
    pieces = _pieces(Tokenizer.from_file(tokenizer_file))

    @F.arrow_udf("string")
    def join_pieces(column: pa.Array) -> pa.Array:
        return _joined(column, pieces)

    return F.when(ids.isNotNull(), join_pieces(ids))


def encode_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; token count and digests of the ids and of the decoded text."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    written = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encode(spark, docs, file, decoded=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(written, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
