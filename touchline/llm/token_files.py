"""Store a corpus as binary files of token ids, with random access to any token without decoding its neighbors.

``codes/`` holds the files, and ``manifest/`` is a Parquet table with each file's start offset in the corpus.
A file consists of little-endian 64-bit words: the magic bytes; the file number, which ascends in corpus order;
the document and token counts; the document ids, their validity flags and the document end offsets; and the token
ids as :mod:`touchline.llm.addressable` codes. The file ends with a single line feed.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import addressable
from touchline.llm.rows import pack_rows, unpack_rows
from touchline.llm.text import split_batches
from touchline.llm.tokenizing import task_encoder
from touchline.operators.groups import Batches
from touchline.operators.skew import SplitWindow, attach, running_sum
from touchline.sources.scratch import materialize, materialize_lookup
from touchline.sources.warehouse import cluster_by_range

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_MAGIC = b"TOKDAC01"
_HEADER_WORDS = 4

# A file number is the id of its sorted partition, followed by this many bits for its index within the partition.
_POSITION_BITS = 24

# Batch sizes: bytes of text to tokenize, and approximate number of ids to decode.
_TEXT_BYTES, _DECODED_IDS = 4 << 20, 1 << 17

# Positions are matched to files with an equi-join on chunks of this many tokens.
_CHUNK_SIZE = 1 << 20


class TokenFile:
    """Read a token file in place from a buffer. Pass a memory map to load only the requested bytes."""

    def __init__(self, content: bytes | memoryview | pa.Buffer):
        words = np.frombuffer(content, "<i8", len(content) // 8)
        if words[:1].tobytes() != _MAGIC:
            raise ValueError("This is not a file of token ids")
        _, self.number, n_documents, _ = words[:_HEADER_WORDS].tolist()
        index, codes = np.split(words[_HEADER_WORDS:], [3 * n_documents])
        ids, has_id, end_offsets = index.reshape(3, n_documents)
        self.doc_ids = pa.array(ids, mask=has_id == 0)
        self.offsets = np.append(0, end_offsets)
        self.tokens = addressable.DirectlyAddressableCodes(codes.view("<u8"))

    @staticmethod
    def content(number: int, documents: pa.RecordBatch) -> bytes:
        """Serialize a batch of ``doc_id`` and ``ids`` rows to the token file format."""
        doc_ids = documents["doc_id"]
        tokens = documents["ids"].flatten().to_numpy()
        index = [
            doc_ids.fill_null(0),
            doc_ids.is_valid(),
            np.cumsum(documents["ids"].value_lengths().to_numpy()),
        ]
        header = np.concatenate(
            [[number, len(documents), len(tokens)], *map(np.asarray, index)],
            dtype="<i8",
        )
        return b"".join([_MAGIC, header.tobytes(), addressable.encode(tokens)])


class TokenCorpus:
    """Reader for a directory written by :func:`write_token_files`."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def manifest(self) -> DataFrame:
        """Return one row per ``file``, with its ``n_documents``, ``n_tokens`` and ``start`` offset in the corpus."""
        return self._spark.read.parquet(f"{self._path}/manifest")

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed little-endian uint32)."""
        file_offsets = materialize_lookup(self.manifest().select("file", "start"))
        files = _read_file_contents(self._spark, f"{self._path}/codes").join(
            file_offsets, "file"
        )
        return files.mapInArrow(
            _decode_documents,
            "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY",
        )

    def tokens_at(self, queries: DataFrame) -> DataFrame:
        """Add the ``token_id`` at each row's ``position`` in the corpus, or null if there is none.

        Only files that contain a requested position are read, and only the requested tokens are decoded.
        """
        rows = pack_rows(queries).selectExpr("row", "bigint(row.position) AS position")
        chunks_expr = f"explode(sequence(start DIV {_CHUNK_SIZE}, (start + n_tokens) DIV {_CHUNK_SIZE})) AS stretch"
        matched = (
            rows.selectExpr("position", f"position DIV {_CHUNK_SIZE} AS stretch")
            .distinct()
            .join(self.manifest().selectExpr("*", chunks_expr), "stretch")
            .filter("position >= start AND position < start + n_tokens")
        )
        by_file = materialize(
            matched.groupBy("file", "start").agg(
                F.collect_list("position").alias("positions")
            )
        )
        paths = [
            f"{self._path}/codes/{name}" for (name,) in by_file.select("file").collect()
        ]
        files = _read_file_contents(self._spark, *paths).join(by_file, "file")
        tokens = files.mapInArrow(_lookup_tokens, "position BIGINT, token_id BIGINT")
        return unpack_rows(attach(rows, tokens, ["position"]), "token_id")


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | None = None,
    end_id: int = 0,
    file_tokens: int = 1 << 21,
) -> TokenCorpus:
    """Tokenize each ``text``, append ``end_id``, and write the token ids to a new directory in ``doc_id`` order.

    ``tokenizer_file`` is a definition for the ``tokenizers`` library and defaults to the byte-level tokenizer in
    ``TOKENIZER_DIR``. Only the driver needs access to it. Documents never span files, and a file is closed once it
    reaches ``file_tokens`` ids. Rows are shuffled once, and Spark commits the output, so failed tasks leave no files.

    Null or empty text produces only the end id, and long texts are never truncated. Null ``doc_id`` values sort
    first. Rows with the same ``doc_id`` are all written, ordered by text hash. Other columns are not stored.
    Invalid UTF-8 becomes the Unicode replacement character. Empty input produces a corpus with no files.
    """
    spark = docs.sparkSession
    tokenizer_path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    definition = spark.sparkContext.broadcast(
        tokenizer_path.read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, _TEXT_BYTES):
            ids, offsets = task_encoder(definition.value).encode(batch["text"])
            with_end_ids = offsets + np.arange(len(offsets)), np.insert(
                ids, offsets[1:], end_id
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": pa.LargeListArray.from_arrays(*with_end_ids),
                }
            )

    def encode_files(batches: Batches) -> Batches:
        first_number = TaskContext.get().partitionId() << _POSITION_BITS
        for number, documents in enumerate(
            _fill_files(tokenize_batches(batches), file_tokens), first_number
        ):
            yield pa.record_batch({"content": [TokenFile.content(number, documents)]})

    keyed = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        "xxhash64(text) AS version",
        "make_valid_utf8(text) AS text",
    )
    contents = cluster_by_range(keyed, ["doc_id", "version"]).mapInArrow(
        encode_files, "content BINARY"
    )
    # Spark has no raw binary sink, but the text sink writes values unchanged and works on any file system.
    writer = contents.select(F.col("content").cast("string")).write
    writer.option("maxRecordsPerFile", 1).text(f"{path}/codes", compression="none")
    _build_manifest(_read_file_contents(spark, f"{path}/codes")).write.parquet(
        f"{path}/manifest"
    )
    return TokenCorpus(spark, path)


def _fill_files(batches: Batches, file_tokens: int) -> Iterator[pa.RecordBatch]:
    pending, remaining = [], file_tokens
    for batch in batches:
        while len(batch):
            cum_tokens = np.cumsum(batch["ids"].value_lengths().to_numpy())
            n_rows = min(int(np.searchsorted(cum_tokens, remaining)) + 1, len(batch))
            pending = [*pending, batch[:n_rows]]
            remaining = remaining - cum_tokens[n_rows - 1]
            batch = batch[n_rows:]
            if remaining <= 0:
                yield pa.concat_batches(pending)
                pending, remaining = [], file_tokens
    if pending:
        yield pa.concat_batches(pending)


def _read_file_contents(spark: SparkSession, *paths: str) -> DataFrame:
    files = spark.read.format("binaryFile").load(list(paths)).filter("length > 0")
    return files.selectExpr("substring_index(path, '/', -1) AS file", "content")


def _build_manifest(files: DataFrame) -> DataFrame:
    """Build the manifest from the committed files' headers. ``start`` is the token count of all preceding files."""

    def read_word(index: int, alias: str) -> str:
        hex_bytes = f"reverse(regexp_extract_all(hex(substring(content, {8 * index + 1}, 8)), '..', 0))"
        return f"bigint(conv(array_join({hex_bytes}, ''), 16, 10)) AS {alias}"

    headers = files.selectExpr(
        "file",
        read_word(1, "number"),
        read_word(2, "n_documents"),
        read_word(3, "n_tokens"),
    )
    window = SplitWindow(
        ["'corpus'"], [f"shiftright(number, {_POSITION_BITS})"], "number"
    )
    running_totals = window.apply(materialize(headers), stop=running_sum("n_tokens"))
    return running_totals.selectExpr(
        "file", "n_documents", "n_tokens", "stop - n_tokens AS start"
    )


def _decode_documents(batches: Batches) -> Batches:
    for batch in batches:
        for content, start in zip(
            batch["content"], batch["start"].to_pylist(), strict=True
        ):
            file = TokenFile(content.as_buffer())
            batch_starts = np.flatnonzero(
                np.diff(file.offsets[:-1] // _DECODED_IDS, prepend=-1)
            )
            for first, stop in zip(
                batch_starts, [*batch_starts[1:], len(file.doc_ids)], strict=True
            ):
                offsets = file.offsets[first : stop + 1]
                ids = file.tokens.between(offsets[0], offsets[-1]).astype(
                    "<u4", copy=False
                )
                buffers = [
                    None,
                    pa.py_buffer(4 * (offsets - offsets[0])),
                    pa.py_buffer(ids),
                ]
                columns = {
                    "doc_id": file.doc_ids[first:stop],
                    "start": start + offsets[:-1],
                }
                columns["n_tokens"] = np.diff(offsets)
                columns["ids"] = pa.Array.from_buffers(
                    pa.large_binary(), stop - first, buffers
                ).cast(pa.binary())
                yield pa.record_batch(columns)


def _lookup_tokens(batches: Batches) -> Batches:
    for batch in batches:
        for content, start, positions in zip(
            batch["content"], batch["start"], batch["positions"], strict=True
        ):
            ids = TokenFile(content.as_buffer()).tokens.take(
                positions.values.to_numpy() - start.as_py()
            )
            yield pa.record_batch(
                {"position": positions.values, "token_id": ids.astype(np.int64)}
            )
