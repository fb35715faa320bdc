"""Token counts per document from flat token files that have no index.

A token file is a run of fixed-width little-endian token ids in which a separator id ends every document.
Files are read in blocks. Each block is searched for separators on its own, in one vectorised comparison; a
document that spans blocks is then put together from a prefix scan over one small row per block. The scan has
two levels, so a single very large file is also spread over tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.llm.stored import stored

BLOCK_BYTES = 1 << 20
RUN_BLOCKS = 4096
TASK_BYTES = 64 << 20


def token_file_blocks(spark: SparkSession, path: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``file``, ``block`` and ``content`` of the token files under ``path``, of any size.

    Only names and lengths are listed; each task then reads its own byte ranges from the shared file system.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "length")
    last = F.floor((F.greatest("length", F.lit(1)) - 1) / block_bytes)
    total = files.agg(F.sum(last + 1)).first()[0] or 0
    # A given number of tasks is kept, however little the names of the blocks weigh.
    tasks = max(spark.sparkContext.defaultParallelism, -(-total * block_bytes // TASK_BYTES))
    blocks = files.select(F.col("path").alias("file"), F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block"))
    return blocks.repartition(tasks).mapInArrow(_range_reader(block_bytes), "file string, block bigint, content binary")


def document_token_counts(blocks: DataFrame, separator: int, token_bytes: int = 2) -> DataFrame:
    """``file``, ``document`` (from 0), ``start``, ``n_tokens`` and ``ended`` for every document.

    ``blocks`` has ``file``, ``block`` (consecutive numbers) and ``content``, whole tokens of ``token_bytes``
    (2, 4 or 8) bytes. ``start`` is the place of the first token in the file; separators are not counted. Two
    separators in a row enclose a document of no tokens. Tokens after a file's last separator form a document
    with ``ended`` false. Null or empty content holds no tokens; blocks must not repeat.
    """
    scanned = stored(
        blocks.select("file", "block", "content").mapInArrow(
            _separator_finder(separator, token_bytes), "file string, block bigint, tokens bigint, ends array<int>"
        )
    )
    blocks_of = scanned.select("file", "block", "tokens", F.size("ends").cast("long").alias("documents"),
                               F.get("ends", F.size("ends") - 1).alias("last"))
    placed = _with_earlier(blocks_of).join(scanned.select("file", "block", "ends"), ["file", "block"])
    ends = placed.select("file", "tokens_before", "documents_before", "open_from", "ends", F.posexplode("ends").alias("i", "end"))
    start = F.when(F.col("i") == 0, F.col("open_from")).otherwise(F.get("ends", F.col("i") - 1) + 1 + F.col("tokens_before"))
    ended = ends.select(
        "file", (F.col("documents_before") + F.col("i")).alias("document"), start.alias("start"),
        (F.col("tokens_before") + F.col("end") - start).alias("n_tokens"), F.lit(True).alias("ended"),
    )
    whole = blocks_of.groupBy("file").agg(F.sum("tokens").alias("tokens"), F.sum("documents").alias("document"))
    closed = ended.groupBy("file").agg(F.max(F.col("start") + F.col("n_tokens") + 1).alias("start"))
    rest = whole.join(closed, "file", "left").withColumn("start", F.coalesce("start", F.lit(0)))
    rest = rest.where("tokens > start").select("file", "document", "start", F.col("tokens") - F.col("start"), F.lit(False))
    return ended.union(rest)


def _with_earlier(blocks: DataFrame) -> DataFrame:
    """What lies before each block: tokens, documents, and where the document that it begins in starts."""
    runs = blocks.withColumn("run", F.floor(F.col("block") / RUN_BLOCKS))
    inside = Window.partitionBy("file", "run").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda column, window: F.coalesce(F.sum(column).over(window), F.lit(0))
    runs = runs.withColumns({"t": before("tokens", inside), "d": before("documents", inside)})
    runs = runs.withColumn("o", F.max(F.col("t") + F.col("last") + 1).over(inside))
    sums = runs.groupBy("file", "run").agg(
        F.sum("tokens").alias("run_tokens"), F.sum("documents").alias("run_documents"),
        F.max(F.col("t") + F.col("last") + 1).alias("run_open"),
    )
    earlier = Window.partitionBy("file").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumns({"T": before("run_tokens", earlier), "D": before("run_documents", earlier)})
    sums = sums.withColumn("O", F.coalesce(F.max(F.col("T") + F.col("run_open")).over(earlier), F.lit(0)))
    sums = sums.select("file", "run", F.col("T").alias("run_at"), F.col("D").alias("run_from"), F.col("O").alias("run_open_from"))
    return runs.join(sums, ["file", "run"]).select(
        "file", "block",
        (F.col("run_at") + F.col("t")).alias("tokens_before"),
        (F.col("run_from") + F.col("d")).alias("documents_before"),
        F.coalesce(F.col("run_at") + F.col("o"), "run_open_from").alias("open_from"),
    )


def _range_reader(block_bytes: int) -> Callable:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, block in zip(batch.column("file").to_pylist(), batch.column("block").to_pylist()):
                system, path = _file_system(file)
                with system.open_input_file(path) as tokens:
                    size = min(block_bytes, tokens.size() - block * block_bytes)
                    content = tokens.read_at(size, block * block_bytes)
                yield pa.RecordBatch.from_pydict({"file": [file], "block": [block], "content": [content]})

    return read


def _file_system(file: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark names it, and the path within."""
    if file.startswith("file:"):
        return fs.LocalFileSystem(), "/" + file.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(quote(file, safe=":/@"))


def _separator_finder(separator: int, token_bytes: int) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, ends = [], []
            for content in batch.column("content"):
                tokens = np.frombuffer(content.as_py() or b"", dtype=f"<u{token_bytes}")
                counts.append(len(tokens))
                ends.append(np.flatnonzero(tokens == separator).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("file"), batch.column("block").cast(pa.int64()), pa.array(counts, pa.int64()),
                 pa.array(ends, pa.list_(pa.int32()))],
                names=["file", "block", "tokens", "ends"],
            )

    return find
