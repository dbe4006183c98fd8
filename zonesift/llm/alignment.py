"""Align two tokenizers on a corpus by finding the tokens that cover the same bytes.

Tokenizer A is a byte-level BPE and B is a SentencePiece model. Token boundaries shared by both split a text into
*groups*. A *link* is a pair of tokens with overlapping byte spans. The document frequencies of linked id pairs form
the table used to map a model's embeddings or logits to the other vocabulary.

Tokenization is the expensive step, and corpora contain many duplicates. Documents are therefore deduplicated by full
text, each distinct text is aligned once and weighted by its count, and the results are joined back to the document ids.
"""

import os
from collections.abc import Iterator, Sequence
from functools import cached_property, partial
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    sha2,
    unhex,
    when,
    zeroifnull,
)
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from zonesift.llm import PickleByValue
from zonesift.llm.words import (
    SPACE,
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    slice_batches,
)
from zonesift.operators.skew import skew_join
from zonesift.sources.files import make_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
# Approximate number of id pair counts per broadcast block. Blocks are broadcast one at a time.
BLOCK_PAIRS = 4_000_000
# Size of each Python worker's word-to-token cache, and bytes of text per cache lookup.
MEMO_BYTES, LOOKUP_BYTES = 48 << 20, 4 << 20
ALIGN_BATCH_BYTES = 1 << 18
# A byte-level vocabulary maps these bytes to themselves and the rest to consecutive code points from U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
_ALIGNED_SCHEMA = ", ".join(
    [
        "text_key binary, count long",
        *(f"{name} long" for name in COUNT_COLUMNS),
        "groups string, pairs binary, links binary",
    ]
)


def alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document alignment metrics for the default tokenizers, replacing ``groups`` with its digest."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    digest = when(col("groups") == "", "").otherwise(sha2("groups", 256))
    return align_documents(documents, keep=[digest.alias("groups_sha256")]).documents


class Alignment(NamedTuple):
    """Per-document metrics in ``documents``, and ``(a_id, b_id, documents, is_best)`` per id pair in ``pairs``."""

    documents: DataFrame
    pairs: DataFrame


def align_documents(
    documents: DataFrame,
    byte_tokenizer_path: str | None = None,
    piece_tokenizer_path: str | None = None,
    keep: Sequence[Column | str] = ("groups",),
    block_pairs: int = BLOCK_PAIRS,
) -> Alignment:
    """Tokenize each ``text`` with both tokenizers, with a leading space and no truncation, and align the tokens.

    For each ``doc_id``, returns the token (``n_a``, ``n_b``), group and link counts; ``count_sum``, the document
    frequency of each link's id pair summed over all links; ``n_best``, the number of links whose pair is the most
    frequent for its A id, including ties; and ``groups``, the ids formatted as ``a1,a2|b1;a3|b2,b3``. That string is
    four times as long as the document, so ``keep`` can list expressions derived from it to store instead.

    The tokenizer files default to those in ``TOKENIZER_DIR`` and are not needed on executors. Special tokens are
    treated as plain text. Texts that are null, empty or do not round-trip through both tokenizers get zero counts and
    empty groups. Each row counts as a document, regardless of its ``doc_id``. Other columns are ignored, and empty
    input produces no rows.
    """
    spark = documents.sparkSession
    scratch_dir = make_scratch_path(spark, "alignment")
    tokenizers = TokenizerPair(
        byte_tokenizer_path
        or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER),
        piece_tokenizer_path
        or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_TOKENIZER),
    )
    text = coalesce(col("text").cast("string"), lit("")).cast("binary")
    texts = documents.select("doc_id", text.alias("text"))
    text_key = unhex(sha2("text", 256)).alias("text_key")

    # With partial aggregation, even a heavily duplicated text is shuffled only once per task.
    tokenizers_broadcast = spark.sparkContext.broadcast(PickleByValue(tokenizers))
    distinct_texts = texts.groupBy("text").count().select("text", "count", text_key)
    aligned = distinct_texts.mapInArrow(
        partial(_align_texts, shared=tokenizers_broadcast), _ALIGNED_SCHEMA
    )
    aligned = _stored(
        aligned.select("text_key", "count", *COUNT_COLUMNS, "pairs", "links", *keep),
        f"{scratch_dir}/texts",
    )
    tokenizers_broadcast.destroy()

    # Each window partition is bounded by B's vocabulary size.
    is_best = col("documents") == F.max("documents").over(Window.partitionBy("a_id"))
    pairs = (
        aligned.select("pairs", "count")
        .mapInArrow(
            partial(_count_pairs, dtype=tokenizers.pair_type),
            "pair long, documents long",
        )
        .groupBy("pair")
        .agg(F.sum("documents").alias("documents"))
        .withColumns(
            {
                "a_id": expr(f"pair div {tokenizers.n_ids}"),
                "b_id": col("pair") % tokenizers.n_ids,
            }
        )
        .withColumn("is_best", is_best)
    )
    pairs = _stored(pairs, f"{scratch_dir}/pairs")

    link_scores = _score_links(
        aligned, pairs, tokenizers.pair_type, block_pairs, f"{scratch_dir}/weighed"
    )
    metrics = aligned.drop("count", "pairs", "links").join(
        link_scores.hint("merge"), "text_key", "left"
    )
    key_counts = aligned.select("text_key", "count")
    joined = skew_join(
        texts.select("doc_id", text_key),
        metrics,
        ["text_key"],
        salt_by="doc_id",
        key_counts=key_counts,
    )
    score_columns = (zeroifnull(name).alias(name) for name in ("n_best", "count_sum"))
    extra_columns = aligned.columns[len(aligned.columns) - len(keep) :]
    id_pairs = pairs.select("a_id", "b_id", "documents", "is_best")
    return Alignment(
        joined.select("doc_id", *COUNT_COLUMNS, *score_columns, *extra_columns),
        id_pairs,
    )


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.option("parquet.enable.dictionary", False).parquet(
        path, compression="zstd"
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _score_links(
    aligned: DataFrame, pairs: DataFrame, dtype: np.dtype, block_pairs: int, folder: str
) -> DataFrame:
    """Score each text's links against the corpus-wide pair counts, returning ``(text_key, n_best, count_sum)``.

    Links outnumber words and are too numerous to shuffle, so the counts are broadcast instead. The vocabulary sizes
    only loosely bound the number of pairs, so the counts are broadcast in blocks of A ids, each holding at most
    ``block_pairs`` plus the pairs of one id.
    """
    spark = aligned.sparkSession
    schema = "text_key binary, n_best long, count_sum long"
    pairs_per_id = pairs.groupBy("a_id").count().toArrow().sort_by("a_id")
    a_ids = pairs_per_id["a_id"].to_pylist()
    block_starts = np.flatnonzero(
        np.diff(
            lengths_to_offsets(pairs_per_id["count"].to_numpy())[:-1] // block_pairs,
            prepend=-1,
        )
    )
    for start, end in pairwise([*block_starts, len(a_ids)]):
        block = pairs.where(col("a_id").between(a_ids[start], a_ids[end - 1])).select(
            "pair", "documents", "is_best"
        )
        broadcast = spark.sparkContext.broadcast(
            [column.to_numpy() for column in block.toArrow().sort_by("pair").columns]
        )
        score_block = partial(_score_link_block, shared=broadcast, dtype=dtype)
        aligned.select("text_key", "pairs", "links").mapInArrow(
            score_block, schema
        ).write.parquet(f"{folder}/{start}")
        broadcast.destroy()
    block_scores = spark.read.schema(schema).parquet(
        *(f"{folder}/{start}" for start in block_starts)
    )
    return block_scores.groupBy("text_key").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")
    )


class TokenizerPair:
    """Both tokenizers, with a word-level cache that makes encoding several times faster.

    Text is split before a space when no piece of B contains the preceding byte followed by a space, and the next
    character is a letter, where A's pre-tokenizer regex starts a new match. Neither tokenizer merges across such a
    boundary, so tokenizing word by word gives the same result as tokenizing the whole text.
    """

    def __init__(self, byte_tokenizer_path: str, piece_tokenizer_path: str):
        self._a = Tokenizer.from_file(byte_tokenizer_path)
        self._a.no_truncation()
        self._a.no_padding()
        self._b = SentencePieceProcessor(model_file=piece_tokenizer_path)
        if self._a.normalizer is not None or not getattr(
            self._a.pre_tokenizer, "use_regex", False
        ):
            raise ValueError(
                f"{byte_tokenizer_path} is not a plain byte-level tokenizer"
            )

        non_printable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
        to_latin = {0x100 + index: byte for index, byte in enumerate(non_printable)}
        a_tokens = (
            self._a.id_to_token(token_id) or ""
            for token_id in range(max(self._a.get_vocab().values()) + 1)
        )
        a_bytes = [
            token.translate(to_latin).encode("latin-1", "replace") for token in a_tokens
        ]
        b_bytes = [
            (
                bytes.fromhex(piece[3:5])
                if self._b.is_byte(token_id)
                else piece.replace("▁", " ").encode()
            )
            for token_id, piece in enumerate(
                map(self._b.id_to_piece, range(len(self._b)))
            )
        ]
        self._spellings = pa.array(a_bytes, pa.binary()), pa.array(b_bytes, pa.binary())
        self.lengths = [
            pc.binary_length(vocab_bytes).to_numpy() for vocab_bytes in self._spellings
        ]
        self.n_ids = max(len(a_bytes), len(b_bytes))
        self.id_type, self.pair_type = np.min_scalar_type(
            self.n_ids
        ), np.min_scalar_type(self.n_ids**2)
        self._ends_word = np.ones(256, bool)
        self._ends_word[
            [
                byte
                for piece in b_bytes
                for byte, next_byte in pairwise(piece)
                if next_byte == SPACE
            ]
        ] = False
        self._memo = pa.schema(
            dict.fromkeys(("word", "a", "b"), pa.binary())
        ).empty_table()

    @cached_property
    def numerals(self) -> pa.Array:
        """Lookup table of decimal id strings: all ids suffixed with ``,``, then with ``|``, then with ``;``."""
        return pa.array(
            [f"{token_id}{sep}" for sep in ",|;" for token_id in range(self.n_ids)],
            pa.large_string(),
        )

    def encode(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return the A and B ids of each space-prefixed text, packed as ``id_type``; empty unless both round-trip."""
        prefixed = pa.array(
            [b" " + text if text else b"" for text in texts.to_pylist()],
            pa.large_binary(),
        )
        data, text_offsets = from_binary_array(prefixed, "u1")
        # Treat a non-ASCII character as a letter unless its UTF-8 lead byte can start whitespace (C2, E1 to E3).
        next_bytes = data[2:]
        is_letter = ((next_bytes | 0x20) - ord("a") < 26) | (
            (next_bytes > 0xC2) & (next_bytes - 0xE1 > 2)
        )
        spaces = np.flatnonzero((data[1:-1] == SPACE) & is_letter) + 1
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces] = self._ends_word.take(data.take(spaces - 1))
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        word_offsets = np.searchsorted(boundaries, text_offsets)

        tokens = [
            column.combine_chunks().take(words.indices)
            for column in self._recall(words.dictionary).columns
        ]
        invalid_indices = (
            pc.indices_nonzero(tokens[0].is_null()).to_numpy().view(np.int64)
        )
        is_lossless = np.diff(np.searchsorted(invalid_indices, word_offsets)) == 0
        unpacked = (from_binary_array(column, self.id_type) for column in tokens)
        return tuple(
            pc.if_else(is_lossless, to_binary_array(ids, offsets[word_offsets]), b"")
            for ids, offsets in unpacked
        )

    def _recall(self, words: pa.Array) -> pa.Table:
        """Look up the ``a`` and ``b`` token ids of distinct words, tokenizing and caching any misses."""
        if self._memo.nbytes > MEMO_BYTES:
            # Evict the newer half, since words seen earlier are likely to be more frequent.
            self._memo = self._memo.slice(0, len(self._memo) // 2)
        word_indices = pc.index_in(self._memo["word"], value_set=words)
        hits = word_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        new_entries = self._tokenise(words.take(misses))
        tokens = pa.concat_tables(
            [self._memo.filter(word_indices.is_valid()), new_entries]
        ).drop_columns("word")
        self._memo = pa.concat_tables([self._memo, new_entries])
        return tokens.take(np.argsort(np.concatenate([hits, misses])))

    def _tokenise(self, words: pa.Array) -> pa.Table:
        """Tokenize space-prefixed words into ``(word, a, b)`` rows, with null ids unless both tokenizers round-trip."""
        texts = [word.decode(errors="replace") for word in words.to_pylist()]
        # This setting is not serialized with the tokenizer, so it must be set after the broadcast.
        self._a.encode_special_tokens = True
        batches = (texts[start : start + 1024] for start in range(0, len(texts), 1024))
        a_ids = [
            enc.ids
            for batch in batches
            for enc in self._a.encode_batch_fast(batch, add_special_tokens=False)
        ]
        b_ids = self._b.encode([text[1:] for text in texts], num_threads=1)

        id_columns, is_lossless = [], True
        for id_lists, vocab_bytes in zip((a_ids, b_ids), self._spellings):
            ids, offsets = np.fromiter(
                chain.from_iterable(id_lists), self.id_type
            ), lengths_to_offsets(list(map(len, id_lists)))
            decoded, byte_offsets = from_binary_array(vocab_bytes.take(ids), "u1")
            is_lossless = pc.and_(
                is_lossless,
                pc.equal(to_binary_array(decoded, byte_offsets[offsets]), words),
            )
            id_columns.append(to_binary_array(ids, offsets))
        return pa.table(
            [words, *(pc.if_else(is_lossless, ids, None) for ids in id_columns)],
            self._memo.column_names,
        )


def _align_texts(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    for batch in slice_batches(batches, size=LOOKUP_BYTES):
        a, b = shared.value.encode(batch["text"])
        for chunk in slice_batches(
            [batch.append_column("a", a).append_column("b", b)], size=ALIGN_BATCH_BYTES
        ):
            aligned = _align(chunk["a"], chunk["b"], shared.value)
            yield pa.record_batch(
                {"text_key": chunk["text_key"], "count": chunk["count"], **aligned}
            )


def _align(
    a: pa.Array, b: pa.Array, tokenizers: TokenizerPair
) -> dict[str, pa.Array | np.ndarray]:
    """Compute each text's counts, groups, distinct id ``pairs`` and number of ``links`` per pair.

    The token boundaries of A and B together split the bytes into spans. Each span lies within one token from each
    tokenizer and forms a link.
    """
    (a_ids, a_offsets), (b_ids, b_offsets) = from_binary_array(
        a, tokenizers.id_type
    ), from_binary_array(b, tokenizers.id_type)
    a_ends, b_ends = (
        lengths_to_offsets(lengths.take(ids))
        for lengths, ids in zip(tokenizers.lengths, (a_ids, b_ids))
    )
    end_flags = np.zeros(a_ends[-1] + 1, np.uint8)
    end_flags[a_ends] = 1
    end_flags[b_ends] += 2
    boundaries = np.flatnonzero(end_flags != 0)
    end_flags = end_flags.take(boundaries)
    a_indices = np.cumsum(end_flags & 1, dtype=np.int64) - 1
    b_indices = np.cumsum(end_flags >> 1, dtype=np.int64) - 1
    link_offsets = np.searchsorted(boundaries, a_ends[a_offsets])
    group_offsets = np.flatnonzero(end_flags == 3)

    n_ids = tokenizers.n_ids
    key_offsets = np.arange(len(a) + 1) * n_ids**2
    links = a_ids.take(a_indices[:-1]) * np.int64(n_ids) + b_ids.take(b_indices[:-1])
    pairs, counts = np.unique(
        links + key_offsets[:-1].repeat(np.diff(link_offsets)), return_counts=True
    )
    pair_offsets = np.searchsorted(pairs, key_offsets)
    pairs -= key_offsets[:-1].repeat(np.diff(pair_offsets))

    # Interleave by group: A tokens follow the B tokens of earlier groups, and B tokens follow their group's A tokens.
    a_starts = a_indices.take(group_offsets)
    b_starts = b_indices.take(group_offsets)
    string_indices = np.empty(len(a_ids) + len(b_ids), np.int32)
    string_indices[np.arange(len(a_ids)) + b_starts[:-1].repeat(np.diff(a_starts))] = (
        a_ids
    )
    string_indices[np.arange(len(b_ids)) + a_starts[1:].repeat(np.diff(b_starts))] = (
        b_ids
    )
    string_indices[a_starts[1:] + b_starts[:-1] - 1] += n_ids
    string_indices[a_starts[1:] + b_starts[1:] - 1] += 2 * n_ids
    serialized, byte_offsets = from_binary_array(
        tokenizers.numerals.take(string_indices), "u1"
    )
    groups = [
        serialized[start:end].tobytes()[:-1]
        for start, end in pairwise(byte_offsets[a_offsets + b_offsets])
    ]
    return {
        "n_a": np.diff(a_offsets),
        "n_b": np.diff(b_offsets),
        "n_groups": np.diff(np.searchsorted(group_offsets, link_offsets)),
        "n_links": np.diff(link_offsets),
        "groups": pa.array(groups, pa.string()),
        "pairs": to_binary_array(pairs.astype(tokenizers.pair_type), pair_offsets),
        "links": to_binary_array(counts.astype("<u4"), pair_offsets),
    }


def _count_pairs(
    batches: Iterator[pa.RecordBatch], dtype: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Yield partial document counts per id pair, including duplicates, flushing when the buffer grows too large."""
    totals = empty_table = pa.schema(
        {"pair": pa.int64(), "documents": pa.int64()}
    ).empty_table()
    for batch in slice_batches(batches, "pairs", LOOKUP_BYTES):
        pairs, offsets = from_binary_array(batch["pairs"], dtype)
        doc_counts = batch["count"].to_numpy().repeat(np.diff(offsets))
        counts = pa.table({"pair": pairs.astype(np.int64), "documents": doc_counts})
        sums = (
            pa.concat_tables([totals, counts])
            .group_by("pair", use_threads=False)
            .aggregate([("documents", "sum")])
        )
        totals = sums.rename_columns({"documents_sum": "documents"})
        if totals.nbytes > 8 * LOOKUP_BYTES:
            yield from totals.to_batches()
            totals = empty_table
    yield from totals.to_batches()


def _score_link_block(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, dtype: np.dtype
) -> Iterator[pa.RecordBatch]:
    block_keys, doc_counts, is_best = shared.value
    for batch in slice_batches(batches, "pairs"):
        pairs, offsets = from_binary_array(batch["pairs"], dtype)
        in_block = np.flatnonzero((pairs >= block_keys[0]) & (pairs <= block_keys[-1]))
        indices = np.searchsorted(block_keys, pairs.take(in_block).astype(np.int64))
        links, offsets = from_binary_array(batch["links"], "<u4")[0].take(
            in_block
        ), np.searchsorted(in_block, offsets)
        sums = [
            np.diff(lengths_to_offsets(links * weights.take(indices))[offsets])
            for weights in (is_best, doc_counts)
        ]
        yield pa.record_batch(
            [batch["text_key"], *sums], ["text_key", "n_best", "count_sum"]
        )
