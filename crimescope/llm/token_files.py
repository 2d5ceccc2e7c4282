"""Token counts from flat token files: ids end to end, a separator after each document, no index.

Each file is searched in blocks that are read independently.  A block finds its separators in one
vectorised comparison and reports where they are.  A document that crosses blocks is put together
by a prefix scan over the blocks of its file: the last separator and the number of separators
before each block.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crimescope.llm.byte_bpe import rank_encoder, tokenizer_path
from crimescope.llm.tables import open_folder, read_table
from crimescope.session import run_folder

SEPARATOR = 50256  # the first id that the 50,256 ranks leave free
ID_BYTES = 2
BLOCK_IDS = 4_000_000


def write_token_files(docs: DataFrame, folder: str, rank_file: str, separator: int = SEPARATOR) -> DataFrame:
    """Write documents as flat files of 16-bit ids under `folder`, one file for each task.

    `folder` must be shared by all executors and of a kind that pyarrow's file systems reach (a
    mounted path, HDFS, an object store).  Returns the stored list of what was written: file,
    ordinal (from 0 in the file) and doc_id.  A task that runs again writes a new file, and only
    files on that list count, so a lost executor leaves no trace in the results.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = rank_encoder(rank_file, "<u2")
        end = np.array([separator], "<u2").tobytes()
        files, path = open_folder(folder)
        name, done = f"{uuid.uuid4().hex}.bin", 0
        files.create_dir(path, recursive=True)
        with files.open_output_stream(f"{path}/{name}") as out:
            for batch in batches:
                for text in batch.column(1):
                    out.write(encoder.encode(text.as_py()) + end)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * batch.num_rows, pa.string()),
                     pa.array(np.arange(done, done + batch.num_rows)), batch.column(0)],
                    names=["file", "ordinal", "doc_id"])
                done += batch.num_rows

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    schema = f"file string, ordinal long, doc_id {rows.schema['doc_id'].dataType.simpleString()}"
    rows.mapInArrow(write, schema).write.parquet(f"{folder}/_written")
    return docs.sparkSession.read.schema(schema).parquet(f"{folder}/_written")


def count_tokens(files: DataFrame, folder: str, separator: int = SEPARATOR, block_ids: int = BLOCK_IDS) -> DataFrame:
    """Length of every document in the token files that `files` names in its column file.

    Returns file, ordinal (from 0 in the file) and n_tokens, without the separator.  Two separators
    in a row enclose an empty document; ids after the last separator are a document too.  An empty
    file has none, and a file named twice is read once.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, path = open_folder(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                ids = found.get_file_info(f"{path}/{name}").size // ID_BYTES
                starts = np.arange(0, ids, block_ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(starts), pa.string()), pa.array(starts, pa.int64()),
                     pa.array(np.minimum(starts + block_ids, ids), pa.int64()),
                     pa.array(starts + block_ids >= ids, pa.bool_())],
                    names=["file", "start", "stop", "closes"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, path = open_folder(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with found.open_input_file(f"{path}/{row['file']}") as file:
                    block = file.read_at((row["stop"] - row["start"]) * ID_BYTES, row["start"] * ID_BYTES)
                ends = np.flatnonzero(np.frombuffer(block, "<u2") == separator) + row["start"]
                if row["closes"] and (not len(ends) or ends[-1] < row["stop"] - 1):
                    # Ids after the last separator of the file, if any are left there.
                    ends = np.append(ends, row["stop"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["file"]]), pa.array([row["start"]], pa.int64()),
                     pa.array([ends], pa.list_(pa.int64()))],
                    names=["file", "start", "ends"])

    blocks = files.select("file").distinct().mapInArrow(cut, "file string, start long, stop long, closes boolean")
    searched = (blocks.repartition("file", "start")
                .mapInArrow(search, "file string, start long, ends array<long>"))
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    placed = searched.select(
        "file", "ends",
        F.coalesce(F.max(F.array_max("ends")).over(before), F.lit(-1)).alias("last_end"),
        F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("documents"))
    each = placed.select("file", "ends", "last_end", "documents", F.posexplode("ends").alias("place", "end"))
    previous = F.when(F.col("place") == 0, F.col("last_end")).otherwise(F.get("ends", F.col("place") - 1))
    return each.select("file", (F.col("documents") + F.col("place")).alias("ordinal"),
                       (F.col("end") - previous - 1).alias("n_tokens"))


def count_corpus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as flat token files and return each document's token count from them."""
    folder = run_folder(spark, "token-files")
    written = write_token_files(read_table(spark, data_dir, "documents"), folder,
                                tokenizer_path("byte_bpe_50k.tiktoken"))
    # Both sides grow with the corpus, though the list of ids looks small on disk: never broadcast it.
    return (count_tokens(written, folder).join(written.hint("merge"), ["file", "ordinal"])
            .select("doc_id", "n_tokens"))
