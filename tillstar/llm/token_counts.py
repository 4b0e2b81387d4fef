"""Token counts of document sections from one encoding of the whole text.

A tokenizer may join characters across a section's edge, so sections can't be
encoded one by one. The whole text is encoded once. The tokens of a byte-level
vocabulary spell the text exactly, so their lengths add up to each token's
place in it, and each token goes to the section that holds its first byte.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: The pattern that splits a text before its parts are encoded; it belongs to the vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SECTION = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("tokens", pa.int64())])


class OffsetEncoder:
    """Token lengths of whole texts under a byte-level vocabulary of ranks."""

    def __init__(self, ranks: bytes):
        import tiktoken

        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})
        self.lengths = np.zeros(max(merges.values()) + 1, np.int64)
        self.lengths[list(merges.values())] = [len(token) for token in merges]

    def token_lengths(self, text: str) -> np.ndarray:
        return self.lengths[self.encoding.encode_to_numpy(text, disallowed_special=())]


def count_by_section(text: bytes, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """(edges, tokens, crossing) of a text's lines: edges in code points, tokens by first byte.

    A line ends after its line break. ``crossing`` tokens reach into a later line.
    """
    data = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(data == 10) + 1
    edges = np.unique(np.concatenate([[0], edges, [len(data)]]))
    ends = np.cumsum(lengths)
    first = np.searchsorted(edges, ends - lengths, side="right") - 1
    last = np.searchsorted(edges, ends - 1, side="right") - 1
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return points[edges], np.bincount(first, minlength=len(edges) - 1), int((last > first).sum())


def section_token_counts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_tokens, n_crossing, sections) for every row; ``sections`` has start, end and tokens of each line.

    A token that crosses from one section into the next counts where it starts,
    so the sections always add up to the whole text's tokens. Starts and ends
    are code points, ends exclusive. A null or empty text has no tokens and no
    sections. Special token strings in a text are ordinary text. The vocabulary
    is read once by the calling process and sent to the executors.
    """
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches):
        encoder = OffsetEncoder(ranks.value)
        for batch in batches:
            totals, crossings, bounds = [], [], [0]
            starts, ends, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for value in batch.column(1):
                text = value.as_py()
                edges, tokens, crossing = np.zeros(1, np.int64), np.zeros(0, np.int64), 0
                if text:
                    edges, tokens, crossing = count_by_section(text.encode(), encoder.token_lengths(text))
                totals.append(int(tokens.sum()))
                crossings.append(crossing)
                bounds.append(bounds[-1] + len(tokens))
                starts.append(edges[:-1])
                ends.append(edges[1:])
                counts.append(tokens)
            parts = [pa.array(np.concatenate(part), pa.int64()) for part in (starts, ends, counts)]
            sections = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(parts, fields=list(SECTION)))
            columns = [batch.column(0), pa.array(totals, pa.int64()), pa.array(crossings, pa.int64()), sections]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "n_crossing", "sections"])

    schema = f"doc_id {dict(docs.dtypes)[id_col]}, n_tokens long, n_crossing long, sections array<struct<start:long,end:long,tokens:long>>"
    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(count, schema)


def run_section_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document and of each of its lines; the tokenizer folder defaults to TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return section_token_counts(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
