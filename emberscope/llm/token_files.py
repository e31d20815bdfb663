"""Read and write token ids as flat binary files with Elias-Fano encoded document boundaries.

A dataset is a folder of shards in ascending ``doc_id`` order. Each shard has three files:

- ``<name>.ids``: its documents' concatenated token ids, as little-endian 16- or 32-bit integers.
- ``<name>.bounds``: the start offset of each document in that array, plus the final end offset.
- ``<name>.docs``: the ``doc_id`` of each document.

The last two are :class:`EliasFano` sequences. The Parquet table ``manifest`` lists the shards and
their global token offsets. Every task attempt writes under a unique name and Spark commits the
manifest last, so orphaned files from a lost executor are never read.
"""

from __future__ import annotations

import itertools
import json
import math
import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least
from tokenizers import Tokenizer

from emberscope import storage
from emberscope.llm.arrays import (
    counts_to_offsets,
    pack_binary,
    slice_by_weight,
    unpack_binary,
)
from emberscope.llm.elias_fano import EliasFano
from emberscope.llm.texts import slice_by_bytes, text_or_empty
from emberscope.plans.ordered import block_index, with_running_aggregates
from emberscope.plans.staging import repartition_across_cores, stage_as_table

SHARD_TEXT_BYTES = 160 << 20
REMEMBERED_WORDS = 1_000_000
DOCUMENTS_PER_READ = 4096


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> None:
    """Tokenize each text without truncation, append ``end_id``, and write a dataset to ``folder``.

    ``tokenizer_file`` is a ``tokenizers`` JSON file, read on the driver. A complete dataset is
    never overwritten; rerun the job to finish an incomplete one.

    Null text is treated as empty and produces only ``end_id``. Rows that share a ``doc_id``,
    including exact duplicates, are all written, sorted by text. Rows with a null ``doc_id`` cannot
    be ordered and are dropped.
    """
    spark = docs.sparkSession
    folder = storage.qualify_path(spark, folder)
    # The manifest is a single file, so it is complete if it exists, even without a success marker.
    if storage.list_names(spark, f"{folder}/manifest", "*.parquet"):
        raise FileExistsError(f"{folder} already holds token files")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    writer = _ShardWriter(
        folder, tokenizer_json, end_id, 2 if max_token_id < 1 << 16 else 4
    )

    valid_df = docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    ).dropna()
    estimated_bytes = (
        valid_df.selectExpr("sum(octet_length(text) + 64L)").first()[0] or 0
    )
    num_shards = max(
        math.ceil(estimated_bytes / shard_text_bytes),
        spark.sparkContext.defaultParallelism,
    )
    sorted_df = valid_df.repartitionByRange(num_shards, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    storage.create_folder(spark, folder)
    schema = "shard long, name string, id_bytes long, n_documents long, n_tokens long"
    shards_df = stage_as_table(sorted_df.mapInArrow(writer.write, schema))
    token_offset_agg = (F.sum, col("n_tokens"))
    manifest_df = with_running_aggregates(
        shards_df, [], ["shard"], block_index("shard"), start=token_offset_agg
    )
    manifest_df.fillna(0, "start").repartition(1).write.parquet(
        f"{folder}/manifest", mode="append"
    )


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is an array, or a binary value of little-endian uint32s if ``packed`` is set.
    Each task decodes the boundaries of a range of documents and reads only their token ids.
    """
    folder = storage.qualify_path(spark, folder)
    ranges_df = spark.read.parquet(
        f"{storage.escape_glob(folder)}/manifest"
    ).selectExpr(
        "*", f"explode(sequence(0L, n_documents - 1, {DOCUMENTS_PER_READ})) AS first"
    )
    ranges_df = ranges_df.withColumn(
        "last", least(col("first") + DOCUMENTS_PER_READ, "n_documents")
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_range in batch.to_pylist():
                yield from _read_range(folder, shard_range, packed)

    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return repartition_across_cores(ranges_df, "shard", "first").mapInArrow(
        read_partition, schema
    )


def _read_range(folder: str, shard: dict, packed: bool) -> Iterator[pa.RecordBatch]:
    fs, base_path = storage.task_file_system(f"{folder}/{shard['name']}")

    def read_sequence(suffix: str, extra_count: int) -> np.ndarray:
        with fs.open_input_file(base_path + suffix) as source:
            return EliasFano.from_bytes(source.read()).select(
                shard["first"], shard["last"] + extra_count
            )

    doc_ids = read_sequence(".docs", 0)
    bounds = read_sequence(".bounds", 1)
    id_bytes = shard["id_bytes"]
    with fs.open_input_file(f"{base_path}.ids") as source:
        for rows in slice_by_weight(np.diff(bounds), 1 << 20):
            base_offset = bounds[rows.start]
            offsets = bounds[rows.start : rows.stop + 1] - base_offset
            raw_bytes = source.read_at(offsets[-1] * id_bytes, base_offset * id_bytes)
            ids = np.frombuffer(raw_bytes, f"<u{id_bytes}", offsets[-1]).astype("<i4")
            ids_column = (
                pack_binary(ids, offsets)
                if packed
                else pa.ListArray.from_arrays(offsets, ids)
            )
            columns = [
                doc_ids[rows],
                shard["start"] + bounds[rows],
                np.diff(offsets),
                ids_column,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])


@dataclass(frozen=True)
class _ShardWriter:
    folder: str
    definition: str
    end_id: int
    id_bytes: int

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Stream one partition into one shard and yield its manifest row."""
        first_batch = next(batches, None)
        if first_batch is None:
            return
        shard = TaskContext.get().partitionId()
        name = f"shard-{shard:06}-{uuid.uuid4().hex[:12]}"
        fs, base_path = storage.task_file_system(f"{self.folder}/{name}")
        encoder = WordCachingEncoder(self.definition, f"<u{self.id_bytes}")
        doc_ids = []
        lengths = []
        with fs.open_output_stream(f"{base_path}.ids") as sink:
            for batch in itertools.chain([first_batch], batches):
                doc_ids.append(batch["doc_id"].to_numpy().copy())
                for rows in slice_by_bytes(batch["text"], 4 << 20):
                    ids, offsets = encoder.encode(batch["text"][rows])
                    sink.write(np.insert(ids, offsets[1:], self.end_id))
                    lengths.append(np.diff(offsets) + 1)
        bounds = counts_to_offsets(np.concatenate(lengths))
        for suffix, values in ((".docs", np.concatenate(doc_ids)), (".bounds", bounds)):
            with fs.open_output_stream(base_path + suffix) as sink:
                sink.write(EliasFano.encode(values).to_bytes())
        manifest_row = {"shard": shard, "name": name, "id_bytes": self.id_bytes}
        manifest_row |= {"n_documents": len(bounds) - 1, "n_tokens": bounds[-1]}
        yield pa.RecordBatch.from_pylist([manifest_row])


class WordCachingEncoder:
    """Produces the same token ids as the ``tokenizers`` library, caching them per word.

    A byte-level token never extends from a visible character into whitespace, so texts can safely
    be split there. Other tokenizers bypass the cache and encode whole texts.
    """

    def __init__(self, tokenizer_json: str, dtype: str) -> None:
        # Disable tokenizer threads by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.dtype = dtype
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.wordwise = _is_plain_byte_level(json.loads(tokenizer_json))
        self.words = self.ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text."""
        if not self.wordwise:
            return unpack_binary(self._ask_library(texts), self.dtype)
        data, offsets = unpack_binary(texts)
        is_visible = (data > 0x20) & (data < 0x7F)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_visible[:-1] & ((data[1:] == 0x20) | (data[1:] == 0x0A))
        is_boundary[:-2] |= (data[:-1] == 0x20) & is_visible[1:]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        num_cached = len(self.words)
        words = pa.concat_arrays(
            [self.words, pack_binary(data, boundaries)]
        ).dictionary_encode()
        ids = pa.concat_arrays(
            [self.ids, self._ask_library(words.dictionary[num_cached:])]
        )
        self.words, self.ids = (
            words.dictionary[:REMEMBERED_WORDS],
            ids[:REMEMBERED_WORDS],
        )
        flat_ids, word_offsets = unpack_binary(
            ids.take(words.indices[num_cached:]), self.dtype
        )
        return flat_ids, word_offsets[np.searchsorted(boundaries, offsets)]

    def _ask_library(self, texts: pa.Array) -> pa.Array:
        chunks = []
        for rows in slice_by_bytes(texts, 1 << 16):
            strings = pc.cast(texts[rows], pa.string()).to_pylist()
            encodings = self.tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            flat_ids = np.fromiter(itertools.chain.from_iterable(ids), self.dtype)
            chunks.append(
                pack_binary(
                    flat_ids, counts_to_offsets([len(token_ids) for token_ids in ids])
                )
            )
        return pa.concat_arrays(chunks)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not config["model"].get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or any(map(str.isspace, token["content"]))
            for token in config.get("added_tokens", [])
        )
    )
