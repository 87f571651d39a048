"""Hashes of groups of ids that may be too large to hold as lists."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Ids that are joined to one piece of text before they are sent to the task that hashes their group.
PIECE = 256
EMPTY = hashlib.sha256(b"").hexdigest()


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sorted ids of each run of a group, comma-joined in pieces."""
    for batch in batches:
        groups, ids = batch.column("group").to_numpy(zero_copy_only=False), batch.column("id").to_numpy()
        edges = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1], True]) if len(ids) else np.empty(0, int)
        starts = np.concatenate([np.arange(a, b, PIECE) for a, b in zip(edges[:-1], edges[1:], strict=True)] or [np.empty(0, int)])
        ends = np.r_[starts[1:], len(ids)] if len(starts) else starts
        text = [",".join(map(str, ids[a:b].tolist())) for a, b in zip(starts, ends, strict=True)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(groups[starts], pa.binary()), pa.array(ids[starts], pa.int64()), pa.array(text, pa.string())],
            names=["group", "first", "text"])


def _hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each group's pieces, which follow each other."""
    current, running = None, None
    for batch in batches:
        done: list[tuple[bytes, str]] = []
        for group, text in zip(batch.column("group").to_pylist(), batch.column("text").to_pylist(), strict=True):
            if group != current:
                if running is not None:
                    done.append((current, running.hexdigest()))
                current, running = group, hashlib.sha256(text.encode())
            else:
                running.update(b"," + text.encode())
        yield _digests(done)
    if running is not None:
        yield _digests([(current, running.hexdigest())])


def _digests(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    groups, digests = zip(*rows, strict=True) if rows else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(groups, pa.binary()), pa.array(digests, pa.string())], names=["group", "sha256"])


def list_digests(rows: DataFrame) -> DataFrame:
    """Per group of ``rows`` (group binary, id long): SHA-256 of its ids, ascending and comma-joined, as lowercase hex.

    Ids are sorted by range, so a large group is spread over many tasks and reaches the
    one that hashes it as a few pieces of text, which are never held together.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.select("group", "id").repartitionByRange(partitions, "group", "id").sortWithinPartitions("group", "id")
    pieces = ranged.mapInArrow(_pieces, "group binary, first long, text string")
    return pieces.repartition(partitions, F.col("group")).sortWithinPartitions("group", "first").mapInArrow(
        _hash_runs, "group binary, sha256 string")
