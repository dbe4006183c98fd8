"""Detect credentials in text, including those inside arbitrarily nested URL, Unicode, base64 and compressed encodings.

The original text is the first *layer*. Each decoder derives new layers from a layer, and these are scanned and decoded
in turn until no new layers appear. Every byte of a layer maps back to a byte range in the original text.

Memory usage is bounded without truncating the scan: only the segments that contain escapes are unescaped, and
compressed streams are scanned in overlapping windows, one at a time.
"""

import binascii
import bz2
import html
import io
import lzma
import re
import unicodedata
import zlib
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import suppress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    arrow_udf,
    col,
    concat_ws,
    sha2,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

# Secret kind -> (pattern, minimum secret length). The last group of each pattern captures the secret itself.
RULES = {
    "assign": (
        rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (rb"(AKIA[A-Z0-9]+)", 18),
    "hex": (rb"([0-9a-f]{16,})", 16),
}
# A nested compressed stream too long to fit in any window. Only occurs in decompression bombs, which are flagged whole.
OPAQUE = "opaque"
KINDS = [*RULES, OPAQUE]
# A window is two steps long, so any match up to one step long fits entirely in one. The step scales with the text size.
STEP_BYTES, STEP_BYTES_PER_BYTE = 2 << 20, 4
DECODE_CHUNK_BYTES = 1 << 17
PLACEHOLDER = "[SECRET]"

URL_ESCAPE = rb"%([0-9A-Fa-f]{2})"
# Backslash escapes, HTML character references, and UTF-8 full-width forms, zero-width characters and soft hyphens.
UNICODE_OBFUSCATION = (
    rb"[\\%]u([0-9A-Fa-f]{4})|\\U([0-9A-Fa-f]{8})|\\u\{([0-9A-Fa-f]{1,6})\}|\\x([0-9A-Fa-f]{2})"
    rb"""|\\(?P<quoted>["'/\\rn])|(?P<named>&(?:amp|apos|colon|equals|lowbar|plus|quot|sol);)"""
    rb"|&#[xX]([0-9A-Fa-f]{1,6});|&#(?P<decimal>[0-9]{1,7});"
    rb"|\xef[\xbc\xbd][\x80-\xbf]|\xe2\x80[\x8b-\x8d]|\xe2\x81\xa0|\xef\xbb\xbf|\xc2\xad"
)
# Line-wrapped base64, or a single standard or URL-safe run that is long enough to hold the shortest secret.
BASE64_RUN = rb"(?:[A-Za-z0-9+/]{60,76}\r?\n)*[A-Za-z0-9+/_-]{22,}(?:\r?\n[A-Za-z0-9+/]{1,21}(?:=|\r?\n|$))?"
# Magic bytes of each supported compression format.
COMPRESSION_MAGIC = (
    rb"(?P<gzip>\x1f\x8b\x08)|(?P<zlib>\x78[\x01\x5e\x9c\xda])|(?P<bzip2>BZh[1-9]1AY&SY)"
    rb"|(?P<xz>\xfd7zXZ\x00)|(?P<zstd>\x28\xb5\x2f\xfd)"
)
# A safe segment boundary: a plain word and the space before the next. No escape, secret or encoding crosses one.
_BREAK = re.compile(rb" [A-Za-z]+[.,]? (?=[A-Za-z])")
_UP_TO_LAST_BREAK = re.compile(rb"(?s).*" + _BREAK.pattern)
# A decompressor discards the output of a call that hits corrupt data, so corrupt streams are retried byte by byte.
_DECOMPRESSION_ERRORS = (
    OSError,
    MemoryError,
    zlib.error,
    lzma.LZMAError,
    zstandard.ZstdError,
)

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "encodings": pa.list_(pa.string()),
    }
)
_FINDINGS_TYPE = pa.struct({"spans": pa.list_(_SPAN_TYPE), "redacted": pa.string()})


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of the plaintext secret spans, plus all spans, including encoded ones.

    Spans cover the whole match, so an assignment span starts at its keyword.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    findings = find_secrets(col("text"), whole_matches=True)
    scanned = documents.select("doc_id", findings["spans"].alias("found")).withColumn(
        "plain", F.filter("found", lambda span: F.size(span["encodings"]) == 0)
    )
    plaintext_spans, all_spans = (
        array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )
        for spans in ("plain", "found")
    )
    counts = [
        (F.size("plain") - F.size(array_remove("plain.kind", kind)))
        .cast("long")
        .alias(f"n_{kind}")
        for kind in RULES
    ]
    return scanned.select(
        "doc_id",
        *counts,
        sha2(plaintext_spans, 256).alias("base_sha256"),
        all_spans.alias("spans"),
    )


def find_secrets(text: Column, *, whole_matches: bool = False) -> Column:
    """Scan the full text and return a struct of secret ``spans`` and, if there are any, the ``redacted`` text.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` (code point offsets in the original text), and the
    ``encodings`` applied to the secret, outermost first. An assignment span covers only the value, or starts at the
    keyword if ``whole_matches`` is set. The span of a compressed secret covers the compressed data. Spans are sorted
    by start, then kind, and may overlap.

    Decoding continues until no new layers appear, regardless of input or decoded size. The only exception is a nested
    compressed stream larger than 2 MB plus four times the text size, which cannot be fully decoded; the compressed
    data is then reported as a span of kind ``opaque``.

    Null, empty and clean texts have no spans and a null ``redacted``. The result depends only on the text, so
    duplicate rows get identical results and an empty table produces no rows.
    """
    patterns = [
        *(pattern for pattern, _ in RULES.values()),
        URL_ESCAPE,
        UNICODE_OBFUSCATION,
        BASE64_RUN,
    ]
    prefilter_pattern = b"|".join(patterns).decode("ascii")

    @arrow_udf(from_arrow_schema(pa.schema(_FINDINGS_TYPE)))
    def scan_texts(texts: pa.Array) -> pa.Array:
        contents = texts.cast(pa.large_binary())
        findings = [{"spans": [], "redacted": None}] * len(contents)
        # Prefilter with a single Arrow regex pass to skip the many texts that have nothing to match or decode.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(contents, prefilter_pattern)
        ).to_pylist():
            content = contents[row].as_py().decode(errors="replace")
            if spans := scan_layers(content, whole_matches=whole_matches):
                findings[row] = {
                    "spans": spans,
                    "redacted": _redact_spans(content, spans),
                }
        return pa.array(findings, _FINDINGS_TYPE)

    return scan_texts(text.cast("string"))


class _DecodedLayer(NamedTuple):
    """Decoded bytes with source offsets: byte ``i`` maps to bytes ``starts[i]:ends[i]`` of the original text."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    encodings: tuple[str, ...]
    # If the data is truncated at a window boundary, the number of leading bytes that do not overlap the next window.
    unrepeated: int = 0


def scan_layers(
    text: str, *, whole_matches: bool = False
) -> list[tuple[str, int, int, tuple[str, ...]]]:
    """Return ``(kind, start, end, encodings)`` for each secret in a text, with the shortest encoding chain per span."""
    data = text.encode()
    offsets = np.arange(len(data) + 1, dtype=np.int32)
    worklist = deque([_DecodedLayer(data, offsets[:-1], offsets[1:], ())])
    streams = []
    step = STEP_BYTES + STEP_BYTES_PER_BYTE * len(data)
    encodings_by_span, seen = {}, set()
    while worklist or streams:
        # Decompress the next window only after every layer derived from the previous one has been scanned.
        layer = worklist.popleft() if worklist else next(streams[-1], None)
        if layer is None:
            streams.pop()
            continue
        # Deduplicate by content and source range. Duplicates come from cycles or the same decoders in another order.
        layer_key = (
            xxhash.xxh3_128_digest(layer.data),
            *layer.starts[:1],
            *layer.ends[-1:],
            layer.unrepeated,
        )
        if layer_key in seen:
            continue
        seen.add(layer_key)

        for span in _match_secrets(layer, whole_matches):
            encodings_by_span[span] = min(
                encodings_by_span.get(span, layer.encodings), layer.encodings, key=len
            )
        worklist += _unescape_layer(
            layer, "url", URL_ESCAPE, lambda match: binascii.unhexlify(match[1])
        )
        worklist += _unescape_layer(
            layer, "unicode", UNICODE_OBFUSCATION, _deobfuscate_character
        )
        worklist += _decode_base64_runs(layer)
        for match in (
            re.finditer(COMPRESSION_MAGIC, layer.data) if layer.encodings else ()
        ):
            stream = _Stream.at(layer, match)
            streams.append(stream.pieces(step))
            if stream.is_cut_off and match.start() < layer.unrepeated:
                encodings_by_span.setdefault((OPAQUE, *stream.source), stream.encodings)

    if not encodings_by_span:
        return []
    cumulative_chars = np.cumsum(
        np.frombuffer(data, np.uint8) & 0xC0 != 0x80, dtype=np.int32
    )
    spans = [
        (
            kind,
            int(cumulative_chars[start]) - 1,
            int(cumulative_chars[end - 1]),
            encodings,
        )
        for (kind, start, end), encodings in encodings_by_span.items()
    ]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def _match_secrets(
    layer: _DecodedLayer, whole_matches: bool
) -> Iterator[tuple[str, int, int]]:
    for kind, (pattern, min_length) in RULES.items():
        for match in re.finditer(pattern, layer.data):
            start, end = match.span(1)
            if end - start >= min_length:
                yield kind, layer.starts[
                    match.start() if whole_matches else start
                ], layer.ends[end - 1]


def _unescape_layer(
    layer: _DecodedLayer,
    encoding: str,
    pattern: bytes,
    decode: Callable[[re.Match], bytes],
) -> Iterator[_DecodedLayer]:
    """Yield each segment that has escapes with them decoded in place, since a secret may be only partly escaped."""
    escape_regex, segment_end = re.compile(pattern), 0
    while escape := escape_regex.search(layer.data, segment_end):
        prev_break = _UP_TO_LAST_BREAK.match(layer.data, segment_end, escape.start())
        next_break = _BREAK.search(layer.data, escape.end())
        segment_start = prev_break.end() if prev_break else segment_end
        segment_end = next_break.end() if next_break else len(layer.data)
        data = bytearray(layer.data[segment_start:segment_end])
        starts = layer.starts[segment_start:segment_end].copy()
        ends = layer.ends[segment_start:segment_end].copy()
        keep_mask = np.ones(len(data), bool)
        for match in escape_regex.finditer(bytes(data)):
            start, end = match.span()
            decoded = decode(match)
            stop = start + len(decoded)
            data[start:stop], starts[start:stop], ends[start:stop] = (
                decoded,
                starts[start],
                ends[end - 1],
            )
            keep_mask[stop:end] = False
        if keep_mask.any():
            decoded = np.frombuffer(data, np.uint8)[keep_mask].tobytes()
            non_overlap_bytes = (
                0
                if next_break
                else int(keep_mask[: max(layer.unrepeated - segment_start, 0)].sum())
            )
            yield _DecodedLayer(
                decoded,
                starts[keep_mask],
                ends[keep_mask],
                (*layer.encodings, encoding),
                non_overlap_bytes,
            )


def _deobfuscate_character(match: re.Match) -> bytes:
    """Decode an obfuscated character, dropping it if it is invisible. The result is never longer than the match."""
    if match.lastindex is None:
        character = match[0].decode()
    elif match.lastgroup == "quoted":
        character = match["quoted"].decode().replace("r", "\r").replace("n", "\n")
    elif match.lastgroup == "named":
        character = html.unescape(match["named"].decode())
    else:
        code_point = int(
            match[match.lastindex], 10 if match.lastgroup == "decimal" else 16
        )
        character = chr(code_point) if code_point <= 0x10FFFF else "?"
    if unicodedata.category(character) == "Cf":
        return b""
    normalized = unicodedata.normalize("NFKC", character)
    return (
        normalized if len(normalized) == 1 and normalized.isascii() else character
    ).encode(errors="replace")


def _decode_base64_runs(layer: _DecodedLayer) -> Iterator[_DecodedLayer]:
    """Decode each base64 run at all four alignments, since it may start with unrelated characters."""
    for match in re.finditer(BASE64_RUN, layer.data):
        run = match[0].rstrip(b"=").replace(b"-", b"+").replace(b"_", b"/")
        offsets = match.start() + np.flatnonzero(
            np.frombuffer(run, np.uint8) > ord(" ")
        )
        encoded = b"".join(run.split())
        at_layer_end = match.end() >= len(layer.data) - len(b"\r\n")
        for alignment in range(4):
            size = (len(encoded) - alignment) * 3 // 4
            data = binascii.a2b_base64(
                encoded[alignment:] + b"A" * ((alignment - len(encoded)) % 4)
            )[:size]
            # Each decoded byte takes its bits from two adjacent base64 characters.
            char_indices = alignment + np.arange(size) * 4 // 3
            starts = layer.starts[offsets[char_indices]]
            ends = layer.ends[offsets[char_indices + 1]]
            non_overlap_bytes = (
                int(np.searchsorted(offsets[char_indices], layer.unrepeated))
                if at_layer_end
                else 0
            )
            yield _DecodedLayer(
                data, starts, ends, (*layer.encodings, "base64"), non_overlap_bytes
            )


class _Stream(NamedTuple):
    """A compressed stream, its read size in bytes (``feed``), and its byte range in the original text (``source``)."""

    data: memoryview
    feed: int
    source: tuple[int, int]
    encodings: tuple[str, ...]
    is_cut_off: bool

    @classmethod
    def at(cls, layer: _DecodedLayer, match: re.Match) -> "_Stream":
        """Decompress the stream at ``match``, discarding the output, to find its end and detect corruption."""
        data = memoryview(layer.data)[match.start() :]
        for read_size in DECODE_CHUNK_BYTES, 1:
            bytes_consumed, is_truncated = 1, False
            with suppress(*_DECOMPRESSION_ERRORS):
                for _, bytes_consumed in _decompress_chunks(
                    data, match.lastgroup, read_size
                ):
                    pass
                is_truncated = bytes_consumed == len(data)
                break
        source_range = (
            layer.starts[match.start()],
            layer.ends[match.start() + bytes_consumed - 1],
        )
        return cls(
            data,
            read_size,
            source_range,
            (*layer.encodings, match.lastgroup),
            is_truncated,
        )

    def pieces(self, step: int) -> Iterator[_DecodedLayer]:
        """Yield the decompressed data in overlapping windows, up to any truncation, corruption or checksum error."""

        def make_layer(content: bytearray, non_overlap_bytes: int) -> _DecodedLayer:
            starts, ends = (
                np.broadcast_to(offset, len(content)) for offset in self.source
            )
            return _DecodedLayer(
                bytes(content), starts, ends, self.encodings, non_overlap_bytes
            )

        buffer = bytearray()
        with suppress(*_DECOMPRESSION_ERRORS):
            for chunk, _ in _decompress_chunks(
                self.data, self.encodings[-1], self.feed
            ):
                buffer += chunk
                while len(buffer) > 2 * step:
                    yield make_layer(buffer[: 2 * step], step)
                    del buffer[:step]
        if buffer:
            yield make_layer(buffer, 0)


def _decompress_chunks(
    stream: memoryview, compression: str, read_size: int
) -> Iterator[tuple[bytes, int]]:
    """Yield each decompressed chunk with the number of input bytes consumed so far."""
    if compression == "zstd":
        # Only the read position is available for zstd, and it may be past the end of the compressed stream.
        source = io.BytesIO(stream)
        for chunk in zstandard.ZstdDecompressor().read_to_iter(
            source, read_size, DECODE_CHUNK_BYTES
        ):
            yield chunk, source.tell()
        return

    if compression == "bzip2":
        decompressor = bz2.BZ2Decompressor()
    elif compression == "xz":
        decompressor = lzma.LZMADecompressor()
    else:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 32)
    for start in range(0, len(stream), read_size):
        pending_input = stream[start : start + read_size]
        is_output_full = True
        while is_output_full:
            chunk = decompressor.decompress(pending_input, DECODE_CHUNK_BYTES)
            yield chunk, min(start + read_size, len(stream)) - len(
                decompressor.unused_data
            )
            if decompressor.eof:
                return
            pending_input = getattr(decompressor, "unconsumed_tail", b"")
            is_output_full = len(chunk) == DECODE_CHUNK_BYTES


def _redact_spans(text: str, spans: list[tuple]) -> str:
    """Replace each group of overlapping spans with a single placeholder."""
    parts, cursor = [], 0
    for _, start, end, _ in spans:
        if start >= cursor:
            parts += text[cursor:start], PLACEHOLDER
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
