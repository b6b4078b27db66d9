"""Store and query a tokenized corpus as shard files, with one wavelet matrix per shard.

Documents are range-partitioned and sorted by id. Each task tokenizes its partition and writes it as shards of bounded
size. Spark then commits ``manifest``, a table listing each shard and its offset in the global token stream; files not
listed there are not part of the corpus. Every token query runs as a Spark job over the manifest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from liftlab.functions.expressions import exprs, aliased_columns, over_clause
from liftlab.llm.documents import DOC_KEY, select_keyed_docs
from liftlab.llm.encoders import Encoder, encoder_for
from liftlab.llm.kernels.arrays import sizes_to_offsets
from liftlab.llm.shard_file import Shard, ShardIndex
from liftlab.llm.tasks import (
    WorkerModelCache,
    slice_text_batches,
    resolve_tokenizer_path,
)
from liftlab.llm.workspace import create_scratch_folder, workspace, written
from liftlab.operators.skew import spread
from liftlab.session import get_shuffle_partitions
from liftlab.sources.files import Location

_SLICE_BYTES = 1 << 21


@dataclass(frozen=True)
class TokenFormat:
    """Tokenization settings: the tokenizer JSON file, the end-of-document token id, and the target tokens per shard."""

    tokenizer: str = "word_bpe_49k.json"
    end_id: int = 2
    shard_tokens: int = 1 << 22

    def __post_init__(self) -> None:
        if self.end_id < 0 or self.shard_tokens < 1:
            raise ValueError(
                "end_id must not be negative, and shard_tokens must be positive"
            )


def _encode_shards(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, token_format: TokenFormat
) -> Iterator[Shard]:
    """Encode sorted documents into shards. Documents are never split, so a shard may slightly exceed the target size."""
    doc_ids, lengths, token_ids = [], [], []

    def flush() -> Shard:
        arrays = (
            pa.concat_arrays(doc_ids),
            np.concatenate(lengths),
            np.concatenate(token_ids),
        )
        for buffer in (doc_ids, lengths, token_ids):
            buffer.clear()
        return Shard.of(*arrays)

    for batch in slice_text_batches(
        batches, min(_SLICE_BYTES, token_format.shard_tokens)
    ):
        tokens, counts = encoder.encode(batch["text"])
        doc_ids.append(batch["doc_id"])
        lengths.append(counts + 1)
        token_ids.append(np.insert(tokens, np.cumsum(counts), token_format.end_id))
        if sum(map(len, token_ids)) >= token_format.shard_tokens:
            yield flush()
    if token_ids:
        yield flush()


class TokenShards:
    """A tokenized corpus stored as shard files in a folder. Positions are token offsets from the start of the corpus."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = Location(spark, folder).qualified()
        self.manifest = spark.read.parquet(f"{self.folder}/manifest")

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str | None = None,
        token_format: TokenFormat = TokenFormat(),
    ) -> TokenShards:
        """Tokenize each row's full text, in ascending id order, into an empty ``folder`` or a new scratch folder.

        A null or empty text produces only the end-of-document token. Rows with a null id sort last, and rows with the
        same id are ordered by a hash of their text; duplicate rows are all written. Other columns are ignored, and
        empty input produces an empty manifest.

        Tasks write the files through Arrow, which uses its own credentials rather than Spark's. The folder's scheme
        must therefore be ``file`` (a shared mount), ``hdfs``, ``s3``, ``s3a`` or ``gs``.
        """
        spark = docs.sparkSession
        output_dir = (
            Location(spark, folder)
            if folder
            else create_scratch_folder(spark, "tokens")
        )
        if output_dir.has_content():
            raise FileExistsError(
                f"{output_dir} is not empty; choose a new folder for the token files"
            )
        (output_dir / "shards" / "_started").touch()
        base_uri = output_dir.qualified()
        encoder_cache = WorkerModelCache(
            spark,
            encoder_for,
            Path(resolve_tokenizer_path(token_format.tokenizer)).read_text("utf-8"),
        )

        def write_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            start = 0
            for shard in _encode_shards(batches, encoder_cache.get(), token_format):
                relative_path = (
                    f"shards/{partition_id:06d}-{start:012d}-{shard.size}.wm"
                )
                num_bytes = shard.write(f"{base_uri}/{relative_path}")
                stats = {
                    "n_docs": len(shard.lengths),
                    "n_tokens": shard.size,
                    "n_bytes": num_bytes,
                }
                yield pa.RecordBatch.from_pylist(
                    [
                        {
                            "file": relative_path,
                            "part": partition_id,
                            "start": start,
                            **stats,
                        }
                    ]
                )
                start += shard.size

        sorted_docs = (
            select_keyed_docs(docs)
            .repartitionByRange(get_shuffle_partitions(spark), *DOC_KEY)
            .sortWithinPartitions(*DOC_KEY)
        )
        schema = "file string, part long, start long, n_docs long, n_tokens long, n_bytes long"
        with workspace(spark) as materializer:
            shards = materializer(
                sorted_docs.select("doc_id", "text").mapInArrow(write_partition, schema)
            )
            # The unpartitioned window is safe because its input is only one row per partition.
            partition_totals = shards.groupBy("part").agg(
                *aliased_columns(total="sum(n_tokens)")
            )
            partition_offsets = partition_totals.select(
                "part",
                *aliased_columns(
                    earlier=f"sum(total) {over_clause([], 'part')} - total"
                ),
            )
            manifest = shards.join(partition_offsets, "part").withColumns(
                exprs(start="earlier + start")
            )
            written(manifest.drop("part", "earlier"), output_dir / "manifest")
        return cls(spark, str(output_dir))

    def map_shards(
        self, func: Callable[[Shard, int], Iterable[dict]], schema: str
    ) -> DataFrame:
        """Call ``func(shard, start)`` for every shard on the executors. It must yield column dicts matching ``schema``."""
        folder = self.folder

        def process_shards(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for entry in batch.to_pylist():
                    yield from map(
                        pa.record_batch,
                        func(Shard.read(f"{folder}/{entry['file']}"), entry["start"]),
                    )

        return spread(self.manifest.select("file", "start")).mapInArrow(
            process_shards, schema
        )

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` position and token ``ids``."""

        def read_documents(shard: Shard, shard_start: int) -> Iterator[dict]:
            offsets = sizes_to_offsets(shard.lengths)
            token_ids = pa.ListArray.from_arrays(
                offsets.astype(np.int32), shard.ids().view(np.int32)
            )
            yield {
                "doc_id": shard.doc_ids,
                "start": shard_start + offsets[:-1],
                "ids": token_ids,
            }

        return self.map_shards(
            read_documents, "doc_id long, start long, ids array<int>"
        )

    def between(self, start: int, end: int) -> DataFrame:
        """Return the ``token`` at each ``position`` in ``[start, end)``, reading only the shards in that range."""

        def read_range(shard: Shard, shard_start: int) -> Iterator[dict]:
            positions = np.arange(
                max(start - shard_start, 0), min(end - shard_start, shard.size)
            )
            yield {
                "position": shard_start + positions,
                "token": ShardIndex(shard).access(positions).astype(np.int64),
            }

        overlapping_shards = TokenShards(self.manifest.sparkSession, self.folder)
        overlapping_shards.manifest = self.manifest.filter(
            f"start < {end} AND start + n_tokens > {start}"
        )
        return overlapping_shards.map_shards(read_range, "position long, token long")

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return the occurrence count ``n`` of each requested ``token``, using wavelet matrix rank queries."""
        distinct_ids = sorted(set(token_ids))

        def count_tokens(shard: Shard, _: int) -> Iterator[dict]:
            index = ShardIndex(shard)
            yield {
                "token": np.array(distinct_ids, np.int64),
                "n": np.fromiter(map(index.count, distinct_ids), np.int64),
            }

        return (
            self.map_shards(count_tokens, "token long, n long")
            .groupBy("token")
            .agg(*aliased_columns(n="sum(n)"))
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return each ``position`` of a token with its ``doc_id`` and in-document ``offset``, using select queries."""

        def find_occurrences(shard: Shard, shard_start: int) -> Iterator[dict]:
            positions = ShardIndex(shard).occurrences(token_id)
            offsets = sizes_to_offsets(shard.lengths)
            doc_indices = np.searchsorted(offsets, positions, "right") - 1
            doc_ids = shard.doc_ids.take(doc_indices)
            yield {
                "position": shard_start + positions,
                "doc_id": doc_ids,
                "offset": positions - offsets[doc_indices],
            }

        return self.map_shards(
            find_occurrences, "position long, doc_id long, offset long"
        )
