"""Storage for a tokenized corpus as a folder of compressed files, with random access to individual documents.

Each task writes one ``doc_id`` range to one file (see :mod:`tillcast.llm.seekable`), directly to the target
storage: a mounted folder, HDFS or an object store. Every task attempt uses a unique file name, and only the files
listed in the manifest are part of the store. Spark commits the manifest, so a lost executor leaves at worst an
orphan file that is never read.
"""

import math
import uuid
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set

from tillcast.joins import create_literal_df
from tillcast.llm.id_order import find_range_index
from tillcast.llm.seekable import TokenFileReader, TokenFileWriter
from tillcast.llm.tasks import Batches, map_batches, get_shuffle_partitions
from tillcast.llm.texts import Texts, lengths_to_offsets, split_by_weight
from tillcast.llm.tokenizing import ENCODING_BYTES, Vocabulary
from tillcast.sources import filesystem

# Writers and readers hold a file's seek table in memory, so the file count scales with the corpus.
DOCUMENTS_PER_FILE = 250_000

_MANIFEST_SCHEMA = "part int, file string, first_id long, documents long, tokens long"
_BATCH_TOKENS = 2**20


class TokenStore:
    """Reads and writes the token files under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        fs, hadoop_path = filesystem.resolve_path(spark, path)
        self.spark = spark
        self.path = fs.makeQualified(hadoop_path).toString()

    def write(
        self,
        docs: DataFrame,
        vocabulary: Vocabulary,
        end_id: int,
        files: int = 0,
        level: int = 3,
    ) -> None:
        """Write each document's token ids followed by ``end_id``, sorted by ``doc_id``. Fails if the store exists.

        A null ``doc_id`` sorts first, and ties are broken by text. ``files`` is the maximum number of files: by
        default one per shuffle partition, or more if needed to stay near ``DOCUMENTS_PER_FILE``.
        A null text is stored as just ``end_id``. ``level`` is the Zstandard compression level.
        """
        texts_df = docs.select(col("doc_id").cast("long"), "text")
        files = files or max(
            get_shuffle_partitions(self.spark),
            math.ceil(texts_df.count() / DOCUMENTS_PER_FILE),
        )
        partitioned_df = texts_df.repartitionByRange(files, "doc_id")
        write_file = partial(
            _write_file,
            folder=self.path,
            vocabulary=vocabulary,
            end_id=end_id,
            level=level,
        )
        manifest = map_batches(
            partitioned_df.sortWithinPartitions("doc_id", "text"),
            write_file,
            _MANIFEST_SCHEMA,
        )
        manifest.write.parquet(f"{self.path}/manifest")

    def read(self, doc_ids: DataFrame | None = None) -> DataFrame:
        """Read the stored documents as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

        ``ids`` holds little-endian uint32 values. If ``doc_ids``, a DataFrame with a ``doc_id`` column, is given,
        only the matching files are opened and only the matching frames decompressed; unknown and null ids are
        ignored. A frame checksum mismatch fails the read.
        """
        # The manifest has only one row per file.
        manifest = sorted(
            self.spark.read.schema(_MANIFEST_SCHEMA)
            .parquet(f"{self.path}/manifest")
            .collect()
        )
        starts = lengths_to_offsets([entry.tokens for entry in manifest]).tolist()
        entries = [
            (entry, start)
            for entry, start in zip(manifest, starts)
            if doc_ids is None or entry.first_id is not None
        ]
        rows = [
            (index, entry.file, start) for index, (entry, start) in enumerate(entries)
        ]
        files_df = create_literal_df(
            self.spark, rows, "number int, file string, start long"
        )
        if doc_ids is not None:
            doc_id = col("doc_id").cast("long")
            file_index = find_range_index(
                doc_id, [entry.first_id for entry, _ in entries]
            ).alias("number")
            files_df = files_df.join(
                doc_ids.groupBy(file_index).agg(collect_set(doc_id).alias("wanted")),
                "number",
            )
        partitioned_df = files_df.repartitionById(max(1, len(rows)), "number")
        read_files = partial(_read_files, folder=self.path)
        return map_batches(
            partitioned_df,
            read_files,
            "doc_id long, start long, n_tokens long, ids binary",
        )


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    if folder.startswith("file:"):
        return LocalFileSystem(), folder.removeprefix("file:")
    return FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _write_file(
    batches: Batches, folder: str, vocabulary: Vocabulary, end_id: int, level: int
) -> Batches:
    first_batch = next(filter(len, batches), None)
    if first_batch is None:
        return
    partition_id = TaskContext.get().partitionId()
    file_name = f"tokens-{partition_id:06}-{uuid.uuid4().hex[:12]}.zst"
    fs, root = _resolve_filesystem(folder)
    fs.create_dir(root)
    with fs.open_output_stream(
        f"{root}/{file_name}", compression=None, buffer_size=2**20
    ) as stream:
        writer = TokenFileWriter(stream, level)
        for batch in chain([first_batch], batches):
            for rows, texts in Texts.of(batch["text"]).chunks(ENCODING_BYTES):
                token_ids, offsets = vocabulary.encode(texts, end_id)
                for doc_id, (start, end) in zip(
                    batch["doc_id"][rows].to_pylist(), pairwise(offsets.tolist())
                ):
                    writer.add(doc_id, token_ids[start:end])
        writer.finish()
    entry = {"part": pa.array([partition_id], pa.int32()), "file": [file_name]}
    entry["first_id"] = pa.array([next(iter(writer.doc_ids), None)], pa.int64())
    yield pa.record_batch(
        entry | {"documents": [writer.documents], "tokens": [writer.tokens]}
    )


def _read_files(batches: Batches, folder: str) -> Batches:
    fs, root = _resolve_filesystem(folder)
    for request in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{root}/{request['file']}") as file:
            reader = TokenFileReader(file)
            requested_ids = set(request.get("wanted", reader.doc_ids))
            frames = np.flatnonzero(
                [doc_id in requested_ids for doc_id in reader.doc_ids]
            )
            doc_ids, lengths = pa.array(reader.doc_ids, pa.int64()), np.diff(
                reader.token_bounds
            )
            for batch_slice in split_by_weight(lengths[frames], _BATCH_TOKENS):
                batch_frames = frames[batch_slice]
                columns = {
                    "doc_id": doc_ids.take(batch_frames),
                    "start": request["start"] + reader.token_bounds[batch_frames],
                    "n_tokens": lengths[batch_frames],
                    "ids": pa.array(
                        [
                            reader.ids(frame).astype("<u4").tobytes()
                            for frame in batch_frames
                        ],
                        pa.binary(),
                    ),
                }
                yield pa.record_batch(columns)
