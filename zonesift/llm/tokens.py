"""Tokenize documents and store the token ids in compact binary files.

The files use Stream VByte (Lemire, Kurz and Rupp, 2018). Each id is replaced by its frequency rank in the corpus, so
the 256 most frequent ids take one byte. The byte lengths of four ranks are packed into a *control byte*, stored
separately from the data, which allows branchless decoding with lookup tables. A token store is a folder containing:

``ranks``
    Parquet: ``rank``, ``token_id`` and ``count`` for each id in the corpus.
``manifest``
    Parquet: ``file``, ``start`` (total tokens in all preceding files), ``n_tokens`` and ``n_documents`` for each file.
``ids/*.svb``
    All little-endian: ``MAGIC``; an 8-byte document count; one ``DIRECTORY_DTYPE`` entry per document; the control
    bytes; the data bytes. Each document is padded to whole control bytes so it can be decoded independently.
"""

import json
import os
import string
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, make_valid_utf8
from tokenizers import Tokenizer

from zonesift.llm import PickleByValue
from zonesift.llm.words import (
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    expand_ranges,
    slice_batches,
)
from zonesift.operators.skew import get_task_count
from zonesift.sources.files import (
    arrow_path,
    atomic_output,
    ensure_checkpoint_dir,
    resolve_hadoop_path,
    make_scratch_path,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Size limit of each Python worker's word-to-ids cache, and the bytes of text looked up per batch.
MEMO_BYTES = 48 << 20
LOOKUP_BYTES = 6 << 20
PIECES_PER_CALL = 256

MAGIC = b"ZSVB0001"
DIRECTORY_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("n_tokens", "<u4"), ("data_bytes", "<u4")]
)
FILE_BYTES = 16 << 20

# Lookup tables indexed by control byte: the byte lengths of its four values (lowest bits first) and their bit masks.
_LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1).astype(
    np.uint8
)
_MASKS = ((1 << 8 * _LENGTHS.astype(np.int64)) - 1).astype(np.uint32)


def token_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, read them back, and return each document's offset, length and checksum."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = make_scratch_path(spark, "token-files")
    write_token_files(tokenise(documents), folder)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


class TokenTable(NamedTuple):
    """Tokenized documents as ``(doc_id, n_tokens, ids)`` rows, where ``ids`` is the raw bytes of a ``dtype`` array."""

    rows: DataFrame
    dtype: np.dtype
    vocabulary_size: int


def tokenise(
    documents: DataFrame, tokenizer_file: str | None = None, end_id: int = 0
) -> TokenTable:
    """Tokenize each full text without adding special tokens, append ``end_id``, and materialize the result.

    Defaults to the byte-level tokenizer in ``TOKENIZER_DIR``; executors do not need a copy of the file. A null or
    empty text produces only ``end_id``. Rows with a null ``doc_id`` are dropped, rows with a duplicate one are kept,
    and other columns are ignored. Invalid UTF-8 is replaced with the Unicode replacement character.
    """
    spark = documents.sparkSession
    encoder = Encoder(
        tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER),
        end_id,
    )
    text = make_valid_utf8(col("text").cast("string"))
    texts = documents.select(col("doc_id").cast("long"), text.alias("text"))
    # Workers reuse broadcast values across tasks, which preserves the encoder's cache.
    broadcast_encoder = spark.sparkContext.broadcast(PickleByValue(encoder))
    encoded = texts.where(col("doc_id").isNotNull()).mapInArrow(
        partial(_encode_texts, shared=broadcast_encoder),
        "doc_id long, n_tokens long, ids binary",
    )
    folder = make_scratch_path(spark, "tokens")
    encoded.write.option("parquet.enable.dictionary", False).parquet(
        folder, compression="zstd"
    )
    return TokenTable(
        spark.read.schema(encoded.schema).parquet(folder),
        encoder.dtype,
        encoder.vocabulary_size,
    )


def _encode_texts(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    for batch in slice_batches(batches, size=LOOKUP_BYTES):
        ids, offsets = shared.value.encode(batch["text"])
        columns = {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(offsets),
            "ids": to_binary_array(ids, offsets),
        }
        yield pa.record_batch(columns)


class Encoder:
    """A tokenizer wrapper that caches token ids per word, making encoding several times faster.

    Byte-level BPE never merges across the split points used by :meth:`_pieces`, so tokenizing the pieces gives the
    same ids as tokenizing the full text. Other tokenizer types bypass the cache and receive full texts.
    """

    def __init__(self, tokenizer_file: str, end_id: int):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        vocabulary = self._tokenizer.get_vocab()
        self.vocabulary_size = max(end_id, *vocabulary.values()) + 1
        self.dtype = np.dtype("<u2" if self.vocabulary_size <= 1 << 16 else "<u4")

        config = json.loads(self._tokenizer.to_str())
        byte_level_config = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }
        non_splitting_chars = set(string.ascii_letters + string.digits + "<|>_[]/")
        self._by_pieces = (
            config["normalizer"] is None
            and byte_level_config.items() <= (config["pre_tokenizer"] or {}).items()
            and all(
                set(token["content"]) <= non_splitting_chars
                and not (token["lstrip"] or token["rstrip"])
                for token in config["added_tokens"]
            )
        )
        # In a byte-level vocabulary, each character of a token represents one byte.
        self._token_bytes = np.zeros(self.vocabulary_size, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._memo = pa.schema({"piece": pa.binary(), "ids": pa.binary()}).empty_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the offsets of the texts."""
        if self._by_pieces:
            pieces, piece_offsets = self._pieces(texts)
            ids, id_offsets = from_binary_array(
                self._recall(pieces.dictionary).take(pieces.indices), self.dtype
            )
            offsets = id_offsets[piece_offsets]
        else:
            ids, offsets = self._tokenise(texts.fill_null("").to_pylist())
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _tokenise(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return np.fromiter(
            chain.from_iterable(ids_per_text), self.dtype
        ), lengths_to_offsets([len(ids) for ids in ids_per_text])

    @staticmethod
    def _word_starts(data: np.ndarray) -> np.ndarray:
        """Return a mask, excluding the last byte, of the spaces and line feeds that precede a letter and start a token.

        A non-ASCII character counts as a letter unless it shares a UTF-8 lead byte with whitespace (C2, E1 to E3).
        """
        current_byte, next_byte = data[:-1], data[1:]
        next_is_letter = ((next_byte | 0x20) - ord("a") < 26) | (
            (next_byte > 0xC2) & (next_byte - 0xE1 > 2)
        )
        return next_is_letter & (
            (current_byte == ord(" ")) | (current_byte == ord("\n"))
        )

    def _pieces(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split before each word and each period or comma after a letter; return the pieces and per-text offsets."""
        data, text_offsets = from_binary_array(texts, "u1")
        split_mask = np.zeros(len(data) + 1, bool)
        split_mask[:-2] = self._word_starts(data)
        split_mask[1:-1] |= ((data[:-1] | 0x20) - ord("a") < 26) & (
            (data[1:] == ord(".")) | (data[1:] == ord(","))
        )
        split_mask[text_offsets] = True
        split_offsets = np.flatnonzero(split_mask)
        return to_binary_array(
            data, split_offsets
        ).dictionary_encode(), np.searchsorted(split_offsets, text_offsets)

    def _recall(self, pieces: pa.Array) -> pa.Array:
        """Look up the token ids of ``pieces``, which must be distinct. Cache misses are tokenized and cached."""
        if self._memo.nbytes > MEMO_BYTES:
            # Evict the newer half of the cache, since pieces seen earlier are likely to be more frequent.
            self._memo = self._memo.slice(0, len(self._memo) // 2)
        piece_indices = pc.index_in(self._memo["piece"], value_set=pieces)
        hit_indices = piece_indices.drop_null().to_numpy()
        cached_ids = self._memo["ids"].filter(piece_indices.is_valid())
        miss_indices = np.delete(np.arange(len(pieces)), hit_indices)
        new_pieces = pieces.take(miss_indices)

        # A piece that starts a word can safely be appended to any other, so many can share one tokenizer call.
        data, offsets = from_binary_array(new_pieces, "u1")
        can_concat = np.append(self._word_starts(data), False)[offsets[:-1]] & (
            np.diff(offsets) > 1
        )
        can_concat[::PIECES_PER_CALL] = False
        batch_ranges = pairwise([*offsets[:-1][~can_concat], len(data)])
        ids, _ = self._tokenise(
            [data[start:end].tobytes().decode() for start, end in batch_ranges]
        )
        new_ids = to_binary_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

        self._memo = pa.concat_tables(
            [self._memo, pa.table({"piece": new_pieces, "ids": new_ids})]
        )
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
            np.argsort(np.concatenate([hit_indices, miss_indices]))
        )


def write_token_files(
    tokens: TokenTable, folder: str, file_bytes: int = FILE_BYTES
) -> None:
    """Write a token store to a new ``folder``, with documents sorted by ascending ``doc_id``.

    Rows with the same ``doc_id`` are ordered shortest first. Frequency ties are broken by token id. An empty table
    produces no token files. Task retries are idempotent, and files are committed only when the manifest is written.
    """
    spark = tokens.rows.sparkSession
    ensure_checkpoint_dir(spark)
    counts = (
        tokens.rows.select("ids")
        .mapInArrow(
            partial(_count_token_ids, dtype=tokens.dtype, size=tokens.vocabulary_size),
            "token_id long, count long",
        )
        .groupBy("token_id")
        .agg(F.sum("count").alias("count"))
    )
    # Safe to collect: at most one row per vocabulary entry, regardless of corpus size.
    ranks = counts.toArrow().sort_by(
        [("count", "descending"), ("token_id", "ascending")]
    )
    ranks = ranks.add_column(0, "rank", pa.array(range(len(ranks)), pa.int64()))
    spark.createDataFrame(ranks, "rank long, token_id long, count long").coalesce(
        1
    ).write.parquet(f"{folder}/ranks")
    rank_of = np.zeros(tokens.vocabulary_size, "<u4")
    rank_of[ranks["token_id"].to_numpy()] = ranks["rank"].to_numpy()

    encoded = tokens.rows.mapInArrow(
        partial(_encode_token_ranks, dtype=tokens.dtype, rank_of=rank_of),
        "doc_id long, n_tokens long, control binary, data binary",
    )
    files = (
        encoded.repartitionByRange(get_task_count(spark), "doc_id")
        .sortWithinPartitions("doc_id", "n_tokens", "data", "control")
        .mapInArrow(
            partial(
                _write_files,
                folder=resolve_hadoop_path(spark, folder)[1].toString(),
                file_bytes=file_bytes,
            ),
            "part long, file string, start long, n_tokens long, n_documents long",
        )
        .checkpoint()
    )
    # Convert partition-local file offsets to global ones. The unpartitioned window sees only one total per task.
    preceding_partitions = Window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_offsets = (
        files.groupBy("part")
        .agg(F.sum("n_tokens").alias("part_tokens"))
        .select(
            "part",
            coalesce(F.sum("part_tokens").over(preceding_partitions), lit(0)).alias(
                "part_start"
            ),
        )
    )
    manifest = files.join(partition_offsets, "part").withColumn(
        "start", col("part_start") + col("start")
    )
    manifest.select("file", "start", "n_tokens", "n_documents").write.parquet(
        f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a token store as ``(doc_id, start, n_tokens, ids)`` rows, with ids as little-endian 32-bit integers."""
    id_of = (
        spark.read.parquet(f"{folder}/ranks")
        .toArrow()
        .sort_by("rank")["token_id"]
        .to_numpy()
        .astype("<u4")
    )
    manifest = spark.read.parquet(f"{folder}/manifest").select("file", "start")
    return manifest.repartitionByRange(get_task_count(spark), "start").mapInArrow(
        partial(
            _read_files,
            folder=resolve_hadoop_path(spark, folder)[1].toString(),
            id_of=id_of,
        ),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def encode_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode uint32 values as Stream VByte control and data bytes. ``len(values)`` must be a multiple of four."""
    length_codes = (
        (values > 0xFF).view(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    )
    control = (
        length_codes[0::4]
        | length_codes[1::4] << 2
        | length_codes[2::4] << 4
        | length_codes[3::4] << 6
    )
    keep_mask = _MASKS.take(control, axis=0).view(np.uint8).ravel() != 0
    return control, values.view(np.uint8).compress(keep_mask)


def decode_values(control: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Invert :func:`encode_values` by loading four bytes at each value's offset and masking off the extra bytes."""
    starts = lengths_to_offsets(_LENGTHS.take(control, axis=0).ravel())[:-1]
    uint32_view = np.ndarray(
        len(data), "<u4", np.append(data, np.zeros(3, np.uint8)), strides=(1,)
    )
    return uint32_view.take(starts) & _MASKS.take(control, axis=0).ravel()


def _count_token_ids(
    batches: Iterator[pa.RecordBatch], dtype: np.dtype, size: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(size, np.int64)
    for batch in slice_batches(batches, "ids"):
        counts += np.bincount(from_binary_array(batch["ids"], dtype)[0], minlength=size)
    yield pa.record_batch(
        {"token_id": np.flatnonzero(counts), "count": counts[counts > 0]}
    )


def _encode_token_ranks(
    batches: Iterator[pa.RecordBatch], dtype: np.dtype, rank_of: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "ids"):
        ids, offsets = from_binary_array(batch["ids"], dtype)
        lengths = np.diff(offsets)
        control, data = encode_values(
            np.insert(rank_of.take(ids), np.repeat(offsets[1:], -lengths % 4), 0)
        )
        control_offsets = lengths_to_offsets((lengths + 3) // 4)
        data_offsets = lengths_to_offsets(_LENGTHS.sum(axis=1).take(control))[
            control_offsets
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": lengths,
                "control": to_binary_array(control, control_offsets),
                "data": to_binary_array(data, data_offsets),
            }
        )


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write one sorted partition of documents as files of about ``file_bytes``, and yield their manifest rows."""
    file_system, root = arrow_path(folder)
    partition_id = TaskContext.get().partitionId()

    def assign_file_indices() -> Iterator[tuple[int, pa.RecordBatch]]:
        total_bytes = 0
        for batch in slice_batches(batches, "data", max(1, file_bytes // 16)):
            yield total_bytes // file_bytes, batch
            total_bytes += batch.nbytes

    token_offset = 0
    for file_index, file_batches in groupby(
        assign_file_indices(), key=lambda pair: pair[0]
    ):
        rows = pa.concat_batches([batch for _, batch in file_batches])
        (control, _), (data, data_offsets) = from_binary_array(
            rows["control"], "u1"
        ), from_binary_array(rows["data"], "u1")
        lengths = rows["n_tokens"].to_numpy()
        directory = np.rec.fromarrays(
            [rows["doc_id"].to_numpy(), lengths, np.diff(data_offsets)],
            dtype=DIRECTORY_DTYPE,
        )
        file_name = f"ids/{partition_id:07}-{file_index:05}.svb"
        with atomic_output(
            file_system, f"{root}/{file_name}", uuid.uuid4().hex
        ) as stream:
            for section in (
                MAGIC,
                len(rows).to_bytes(8, "little"),
                directory.tobytes(),
                control,
                data,
            ):
                stream.write(section)
        entry = {
            "part": partition_id,
            "file": file_name,
            "start": token_offset,
            "n_tokens": int(lengths.sum()),
            "n_documents": len(rows),
        }
        yield pa.RecordBatch.from_pylist([entry])
        token_offset += entry["n_tokens"]


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str, id_of: np.ndarray
) -> Iterator[pa.RecordBatch]:
    file_system, root = arrow_path(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with file_system.open_input_stream(
            f"{root}/{entry['file']}", compression=None
        ) as stream:
            if stream.read(len(MAGIC)) != MAGIC:
                raise ValueError(f"{entry['file']} is not a token file")
            n_documents = int.from_bytes(stream.read(8), "little")
            directory = np.frombuffer(
                stream.read(n_documents * DIRECTORY_DTYPE.itemsize), DIRECTORY_DTYPE
            )
            lengths = directory["n_tokens"].astype(np.int64)
            control_offsets, data_offsets = lengths_to_offsets(
                (lengths + 3) // 4
            ), lengths_to_offsets(directory["data_bytes"])
            control, data = stream.read(control_offsets[-1]), stream.read(
                data_offsets[-1]
            )
        if len(data) != data_offsets[-1]:
            raise ValueError(f"{entry['file']} is cut short")

        columns = {
            "doc_id": directory["doc_id"].copy(),
            "start": entry["start"] + lengths_to_offsets(lengths)[:-1],
            "n_tokens": lengths,
            "control": to_binary_array(control, control_offsets),
            "data": to_binary_array(data, data_offsets),
        }
        for batch in slice_batches([pa.record_batch(columns)], "data"):
            ranks = decode_values(
                from_binary_array(batch["control"], "u1")[0],
                from_binary_array(batch["data"], "u1")[0],
            )
            lengths = batch["n_tokens"].to_numpy()
            padding_indices = expand_ranges(
                4 * lengths_to_offsets((lengths + 3) // 4)[:-1] + lengths, -lengths % 4
            )
            ids = to_binary_array(
                id_of.take(np.delete(ranks, padding_indices)),
                lengths_to_offsets(lengths),
            )
            yield batch.select(["doc_id", "start", "n_tokens"]).append_column(
                "ids", ids
            )
