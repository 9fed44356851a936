"""Store token ids in raw binary shards, with an index for constant-time document lookup.

Directory layout (all binary values are little-endian):

- `shards/N.bin`: only the token ids of consecutive documents, 2 or 4 bytes each.
- `index/N.bin`: one index partition, holding the pilots of a minimal perfect hash function followed
  by one slot per key with its fingerprint, offset, shard and length. The keys are not stored.
- `keys/`: the document list as Parquet, for full scans.
- `manifest.json`: the shard and index partition sizes. Written last, as the completion marker.

A key is the MD5 digest of a `doc_id` cast to string. Its prefix selects the index partition, and
its second half is the fingerprint.
"""

from __future__ import annotations

import hashlib
import json
import math
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    conv,
    left,
    lit,
    md5,
    octet_length,
    spark_partition_id,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from starloom.llm.batches import (
    CHUNK_BYTES,
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    iter_chunk_slices,
    find_run_starts,
    encode_utf8,
)
from starloom.llm.frames import restore_columns, stash_columns
from starloom.llm.perfect_hash import (
    PILOT_DTYPE,
    bucket_count,
    compute_buckets,
    find_pilots,
    compute_slots,
)
from starloom.llm.words import CACHED_CHUNK_BYTES, WordCache, concat_lists
from starloom.sources.files import (
    write_text_atomically,
    list_names,
    resolve_output_folder,
    qualify_path,
    read_text,
)
from starloom.sources.formats import resolve_filesystem

SHARD_INPUT_BYTES = 256 << 20
PART_KEYS = 1 << 16

_SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<i4"), ("n_tokens", "<u4")]
)
_LOCATION_COLUMNS = ("shard", "offset", "n_tokens")
_LOCATION_SCHEMA = "shard long, offset long, n_tokens long"

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]

_Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class TokenFiles:
    """A fully written token folder, with token counts per shard and key counts per index partition."""

    folder: str
    id_type: str
    shard_sizes: list[int]
    part_sizes: list[int]

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> TokenFiles:
        """Load a folder's manifest. Fails if the write never completed."""
        folder = qualify_path(spark, str(folder))
        return cls(folder, **json.loads(read_text(spark, f"{folder}/manifest.json")))

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the `doc_id` of every row that was written."""
        return spark.read.parquet(f"{self.folder}/keys").select("doc_id")

    def get(self, doc_id: int | str) -> np.ndarray | None:
        """Return a document's token ids, or None if it is not found.

        A lookup takes three small reads, which suits a training data loader.
        """
        digest = hashlib.md5(str(doc_id).encode(), usedforsecurity=False).digest()
        key = np.frombuffer(digest, "<u8").reshape(1, 2)
        part = int.from_bytes(digest[:4], "big") % len(self.part_sizes)
        if not (size := self.part_sizes[part]):
            return None
        with _open_input_file(self.folder, "index", part) as index:
            pilot = _read_array(index, PILOT_DTYPE, compute_buckets(key, size)[0], 1)
            slots_offset = PILOT_DTYPE.itemsize * bucket_count(size)
            [slot] = _read_array(
                index, _SLOT_DTYPE, compute_slots(key, pilot, size)[0], 1, slots_offset
            )
        if slot["fingerprint"] != key[0, 1]:
            return None
        with _open_input_file(self.folder, "shards", slot["shard"]) as shard:
            return _read_array(shard, self.id_type, slot["offset"], slot["n_tokens"])

    def fetch(self, docs: DataFrame, packed: bool = False) -> DataFrame:
        """Look up each row's `doc_id` and add its token `ids`, their count `n_tokens`, and `start`.

        `start` is the total token count of all preceding documents. All three are null for a null
        or unknown `doc_id`. With `packed`, `ids` is binary (four bytes per id) instead of an array.
        Rows are repartitioned by index partition and by shard only to minimise file opens.
        """
        rows = stash_columns(docs, "doc_id").withColumns(
            _key_columns(len(self.part_sizes))
        )
        rows = rows.hint("rebalance", "part").sortWithinPartitions("part")
        rows = _extended(
            rows,
            partial(_look_up_locations, self.folder, self.part_sizes),
            _LOCATION_SCHEMA,
        )
        rows = rows.hint("rebalance", "shard").sortWithinPartitions("shard", "offset")
        read_ids = partial(
            _read_ids,
            self.folder,
            self.id_type,
            lengths_to_offsets(self.shard_sizes),
            packed,
        )
        rows = _extended(
            rows, read_ids, f"start long, ids {'binary' if packed else 'array<int>'}"
        )
        return restore_columns(rows, docs, "start", "n_tokens", "ids")


def write_token_files(
    docs: DataFrame,
    tokenizer_file: str | Path,
    end_id: int,
    output_dir: str | None = None,
    by_word: bool = False,
    part_keys: int = PART_KEYS,
) -> TokenFiles:
    """Tokenize each `text` in full, append `end_id`, and write the ids in ascending `doc_id` order.

    A null or empty text produces only `end_id`. Other columns are ignored. All rows are written,
    with null `doc_id`s last and duplicates ordered by text hash. The index points to the first row
    of a duplicate `doc_id` and omits nulls. The folder must be new and accessible to PyArrow.

    Set `by_word` if the tokenizer never merges a word with the text before its leading space, or
    with a trailing comma or full stop, as with byte-level and end-of-word BPE. Each task then
    encodes each distinct word once.
    """
    spark = docs.sparkSession
    folder = qualify_path(spark, resolve_output_folder(spark, output_dir))
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    definition = Path(tokenizer_file).read_text("utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    id_type = "<u2" if max_token_id < 1 << 16 else "<u4"

    texts = stash_columns(docs, "doc_id", "text").select(
        "doc_id", encode_utf8().alias("text")
    )
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    shard_count = max(
        math.ceil(total_bytes / SHARD_INPUT_BYTES),
        spark.sparkContext.defaultParallelism,
    )
    # Salt with the source partition id: it spreads identical rows across tasks and is stable on retry.
    salted = texts.withColumn("origin", spark_partition_id())
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    partitioned = salted.repartitionByRange(shard_count, *sort_keys, "origin").drop(
        "origin"
    )
    write_shard = partial(_write_shard, folder, id_type, definition, end_id, by_word)
    keys_schema = StructType(
        [texts.schema["doc_id"], *StructType.fromDDL(_LOCATION_SCHEMA)]
    )
    written_docs = partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        write_shard, keys_schema
    )
    written_docs.write.parquet(f"{folder}/keys")

    locations = spark.read.parquet(f"{folder}/keys")
    shard_sizes = dict(locations.groupBy("shard").sum("n_tokens").collect())
    shards = range(max(shard_sizes, default=-1) + 1)
    manifest = {
        "id_type": id_type,
        "shard_sizes": [shard_sizes.get(shard, 0) for shard in shards],
        "part_sizes": _write_index(
            folder, locations.where("doc_id IS NOT NULL"), part_keys
        ),
    }
    write_text_atomically(spark, f"{folder}/manifest.json", json.dumps(manifest))
    return TokenFiles.open(spark, folder)


def _write_shard(
    folder: str,
    id_type: str,
    definition: str,
    end_id: int,
    by_word: bool,
    batches: _Batches,
) -> _Batches:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = partial(_encode, tokenizer)
    if by_word:
        encode = partial(_encode_by_word, WordCache(encode))
    shard = TaskContext.get().partitionId()
    tokens_written = 0
    with _open_atomic_output(folder, "shards", shard) as file:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], CACHED_CHUNK_BYTES):
                encoded = encode(batch["text"][chunk])
                lengths = encoded.value_lengths().to_numpy().astype(np.int64)
                ids = np.insert(
                    encoded.flatten().to_numpy(), np.cumsum(lengths), end_id
                )
                file.write(ids.astype(id_type).tobytes())
                shards, offsets = np.full_like(
                    lengths, shard
                ), tokens_written + lengths_to_offsets(lengths + 1)
                columns = [batch["doc_id"][chunk], shards, offsets[:-1], lengths + 1]
                yield pa.record_batch(columns, ["doc_id", *_LOCATION_COLUMNS])
                tokens_written += len(ids)


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    # Encode one text per call so the tokenizer uses only the task's own core.
    decoded = (
        text.decode(errors="replace") for text in texts.to_numpy(zero_copy_only=False)
    )
    encoded = [tokenizer.encode(text, add_special_tokens=False).ids for text in decoded]
    return pa.array(encoded, pa.list_(pa.int32()))


def _encode_by_word(cache: WordCache, texts: pa.Array) -> pa.ListArray:
    data, text_offsets = flatten_bytes(texts)
    spaces = np.flatnonzero((data[:-1] == ord(" ")) & (data[1:] > ord(" ")))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_punctuation = (data[1:] == ord(",")) | (data[1:] == ord("."))
    is_boundary[1:-1] = (
        is_punctuation & (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
    )
    is_boundary[spaces[~np.isin(data[spaces + 1], _UNICODE_SPACE_LEAD_BYTES)]] = (
        is_boundary[text_offsets]
    ) = True
    boundaries = np.flatnonzero(is_boundary)
    return concat_lists(
        cache(binary_array(data, boundaries)), boundaries.searchsorted(text_offsets)
    )


def _write_index(folder: str, locations: DataFrame, part_keys: int) -> list[int]:
    """Write the index partitions on the executors and return the key count of each."""

    def write_partition(entries: pa.Table) -> pa.Table:
        keys = _digests_to_keys(entries["key"].combine_chunks())
        part = entries["part"][0].as_py()
        pilots = find_pilots(keys)
        slot_indices = compute_slots(
            keys, pilots[compute_buckets(keys, len(keys))], len(keys)
        )
        slots = np.empty(len(keys), _SLOT_DTYPE)
        slots["fingerprint"][slot_indices] = keys[:, 1]
        for field in _LOCATION_COLUMNS:
            slots[field][slot_indices] = entries[field].to_numpy()
        with _open_atomic_output(folder, "index", part) as file:
            file.write(pilots.tobytes() + slots.tobytes())
        return pa.table({"part": [part], "size": [len(keys)]})

    part_count = locations.count() // part_keys + 1
    by_key = locations.withColumns(_key_columns(part_count)).groupBy("part", "key")
    by_key = by_key.agg(F.min(struct(*_LOCATION_COLUMNS)).alias("first")).select(
        "part", "key", "first.*"
    )
    sizes = dict(
        by_key.groupBy("part")
        .applyInArrow(write_partition, "part long, size long")
        .collect()
    )
    return [sizes.get(part, 0) for part in range(part_count)]


def _look_up_locations(
    folder: str, part_sizes: list[int], batches: _Batches
) -> _Batches:
    loaded_part = None
    for part, rows in _split_batches_by_column(batches, "part"):
        entries = np.zeros(len(rows), _SLOT_DTYPE)
        is_missing = np.ones(len(rows), bool)
        if part is not None and (size := part_sizes[part]):
            if part != loaded_part:
                with _open_input_file(folder, "index", part) as index:
                    pilots = _read_array(index, PILOT_DTYPE, 0, bucket_count(size))
                    loaded_part, slots = part, _read_array(
                        index, _SLOT_DTYPE, 0, size, pilots.nbytes
                    )
            keys = _digests_to_keys(rows["key"])
            entries = slots[
                compute_slots(keys, pilots[compute_buckets(keys, size)], size)
            ]
            is_missing = entries["fingerprint"] != keys[:, 1]
        for field in _LOCATION_COLUMNS:
            rows = rows.append_column(
                field, pa.array(entries[field].astype(int), mask=is_missing)
            )
        yield rows


def _read_ids(
    folder: str, id_type: str, shard_starts: np.ndarray, packed: bool, batches: _Batches
) -> _Batches:
    ids_type = pa.binary() if packed else pa.list_(pa.int32())
    for shard, rows in _split_batches_by_column(batches, "shard"):
        if shard is None:
            rows = rows.append_column("start", pa.nulls(len(rows), pa.int64()))
            yield rows.append_column("ids", pa.nulls(len(rows), ids_type))
            continue
        offsets = rows["offset"].to_numpy()
        lengths = rows["n_tokens"].to_numpy()
        rows = rows.append_column("start", pa.array(shard_starts[shard] + offsets))
        boundaries = [
            *find_run_starts(lengths_to_offsets(lengths)[:-1] // CHUNK_BYTES),
            len(rows),
        ]
        with _open_input_file(folder, "shards", shard) as file:
            for chunk in map(slice, boundaries, boundaries[1:]):
                raw_ids = map(
                    partial(_read_array, file, id_type), offsets[chunk], lengths[chunk]
                )
                int32_ids = (ids.astype("<i4") for ids in raw_ids)
                values = [ids.tobytes() if packed else ids for ids in int32_ids]
                yield rows[chunk].append_column("ids", pa.array(values, ids_type))


def _key_columns(part_count: int) -> dict:
    digest = md5(col("doc_id").cast("string"))
    prefix = conv(left(digest, lit(8)), 16, 10).cast("long")
    return {"key": unhex(digest), "part": prefix % part_count}


def _digests_to_keys(digests: pa.Array) -> np.ndarray:
    return flatten_bytes(digests)[0].view("<u8").reshape(-1, 2)


def _extended(
    df: DataFrame, add_columns: Callable[[_Batches], _Batches], added_schema: str
) -> DataFrame:
    return df.mapInArrow(
        add_columns, StructType([*df.schema, *StructType.fromDDL(added_schema)])
    )


def _split_batches_by_column(
    batches: _Batches, column: str
) -> Iterator[tuple[int | None, pa.RecordBatch]]:
    for batch in batches:
        boundaries = [
            *find_run_starts(batch[column].fill_null(-1).to_numpy()),
            len(batch),
        ]
        for start, end in zip(boundaries, boundaries[1:]):
            yield batch[column][start].as_py(), batch[start:end]


def _read_array(
    file: pa.NativeFile, item_type, first: int, count: int, skipped: int = 0
) -> np.ndarray:
    item_size = np.dtype(item_type).itemsize
    content = file.read_at(int(count) * item_size, skipped + int(first) * item_size)
    return np.frombuffer(content, item_type, int(count))


def _open_input_file(folder: str, kind: str, number: int) -> pa.NativeFile:
    file_system, root = resolve_filesystem(folder)
    return file_system.open_input_file(f"{root}/{kind}/{number:06}.bin")


@contextmanager
def _open_atomic_output(folder: str, kind: str, number: int) -> Iterator[pa.NativeFile]:
    """Write to a temporary file unique to this attempt, then rename it, so task retries are safe."""
    file_system, root = resolve_filesystem(folder)
    file_system.create_dir(f"{root}/{kind}")
    temp_path = f"{root}/{kind}/.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as file:
        yield file
    file_system.move(temp_path, f"{root}/{kind}/{number:06}.bin")
