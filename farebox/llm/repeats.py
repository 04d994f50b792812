"""Removal of repeated passages, found with sparse enhanced suffix arrays."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.text import (
    BLOCK,
    BYTE_VALUES,
    in_parts,
    map_batches,
    map_groups,
    mix,
    powers,
    prefix_hashes,
    span_hashes,
    texts_as_bytes,
)
from farebox.session import materialize

LENGTH = 200
# Strings of this many bytes anchor the comparison.
ANCHOR = 64
_CHOICES = LENGTH - ANCHOR + 1
# The surroundings of an anchor are at most this long.
_AROUND = _CHOICES - 1 + LENGTH
# More than the length of any span found around one anchor.
_WIDTHS = 1024
# An anchor with more occurrences than this is compared in blocks of as many.
GROUP = 4096
# There, strings are first compared in runs of neighbouring starts.
_RUN = 12
# So many texts of a batch are held as Python objects, with their anchors, at a time.
_TEXTS = 256


def anchors(data: bytes) -> np.ndarray:
    """Positions of the anchors of a text.

    Of the anchor-sized strings within any ``LENGTH`` bytes, the one with the smallest
    hash is an anchor. So equal strings of that length, wherever they stand, hold an
    anchor at the same place, while only one position in about 70 is one.
    """
    found = []
    whole = np.frombuffer(data, np.uint8)
    for at in range(0, len(whole) - LENGTH + 1, BLOCK // 2):
        block = whole[at : at + BLOCK // 2 + LENGTH - 1]
        starts = np.arange(len(block) - ANCHOR + 1)
        hashes = span_hashes(prefix_hashes(BYTE_VALUES[block]), starts, starts + ANCHOR)
        # Hash first, position after it: the leftmost of equal ones is the smallest.
        ranked = hashes >> np.uint64(20) << np.uint64(20) | starts.astype(np.uint64)
        padded = np.full(-(-len(ranked) // _CHOICES) * _CHOICES, np.iinfo(np.uint64).max, np.uint64)
        padded[: len(ranked)] = ranked
        rows = padded.reshape(-1, _CHOICES)
        ahead = np.minimum.accumulate(rows, axis=1).ravel()
        behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        windows = len(ranked) - _CHOICES + 1
        least = np.minimum(behind[:windows], ahead[_CHOICES - 1 : _CHOICES - 1 + windows])
        found.append(np.unique(least & np.uint64((1 << 20) - 1)).astype(np.int64) + at)
    return np.unique(np.concatenate(found)) if found else np.empty(0, np.int64)


def _surroundings(position: int, size: int) -> tuple[int, int]:
    """What all strings of ``LENGTH`` bytes that hold the anchor cover."""
    return max(0, position - _CHOICES + 1), min(size, position + LENGTH)


def _anchored(texts: DataFrame) -> DataFrame:
    def make(batch: pa.RecordBatch) -> dict:
        keys, places, own, around = [], [], [], []
        for key, data in zip(batch["row_key"].to_pylist(), texts_as_bytes(batch["text"]), strict=True):
            for x in anchors(data).tolist():
                low, high = _surroundings(x, len(data))
                keys.append(key)
                places.append(x)
                own.append(xxhash.xxh3_64_intdigest(data[x : x + ANCHOR]))
                around.append(xxhash.xxh3_64_intdigest(data[low:high], x - low))
        signed = lambda values: pa.array(np.array(values, np.uint64).view(np.int64))
        return {
            "row_key": pa.array(keys, pa.int64()),
            "place": pa.array(places, pa.int64()),
            "anchor": signed(own),
            "around": signed(around),
        }

    return map_batches(texts, make, "row_key long, place long, anchor long, around long", at_once=_TEXTS)


def _common_prefix(a: bytes, b: bytes) -> int:
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def prefix_intervals(strings: list[bytes]) -> Iterator[tuple[int, int, int]]:
    """The inner nodes of the common-prefix tree of sorted strings: ``(length, low, high)``
    for every largest run [low, high) that shares a prefix of that length, by one scan
    with a stack over the common prefixes of neighbours."""
    stack = [(0, 0)]
    for i in range(1, len(strings) + 1):
        common = _common_prefix(strings[i - 1], strings[i]) if i < len(strings) else 0
        low = i - 1
        while stack[-1][0] > common:
            length, low = stack.pop()
            yield length, low, i
        if stack[-1][0] < common:
            stack.append((common, low))


def maximal_repeats(before: list[bytes], after: list[bytes], least: int) -> Iterator[tuple[list[int], int, int]]:
    """Maximal repeats of at least ``least`` bytes around one anchor.

    ``before`` holds the text in front of each occurrence, reversed, and ``after`` what
    follows from it on. Yields ``(occurrences, left, right)``: all occurrences that share
    ``left`` bytes in front and ``right`` after, but differ, as a group, in the byte
    before and in the byte behind.
    """
    order = sorted(range(len(after)), key=after.__getitem__)
    for right, low, high in prefix_intervals([after[i] for i in order]):
        members = sorted(order[low:high], key=before.__getitem__)
        if right >= least:
            yield members, 0, right
        for left, first, last in prefix_intervals([before[i] for i in members]):
            if left + right >= least:
                yield members[first:last], left, right


def _compared(contexts: DataFrame) -> DataFrame:
    """Repeated spans around anchors whose surroundings differ."""

    def make(table: pa.Table, starts: np.ndarray) -> dict:
        keys, places = table["row_key"].to_pylist(), table["place"].to_pylist()
        before, after = table["before"].to_pylist(), table["after"].to_pylist()
        spans = set()
        for low, high in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
            for members, left, right in maximal_repeats(before[low:high], after[low:high], LENGTH):
                for i in members:
                    spans.add((keys[low + i], places[low + i] - left, places[low + i] + right))
        columns = list(zip(*spans, strict=True)) or [[], [], []]
        return {k: pa.array(v, pa.int64()) for k, v in zip(("row_key", "low", "high"), columns, strict=True)}

    return map_groups(contexts, "anchor", make, "row_key long, low long, high long")


def _with_anchors(keyed: DataFrame, wanted: DataFrame) -> DataFrame:
    """Texts with their wanted anchors as ``found``."""
    by_text = wanted.groupBy("row_key").agg(F.collect_list(F.struct("place", "anchor")).alias("found"))
    # The same columns as the final join reads, so that one shuffle of the texts serves both.
    return keyed.join(by_text, "row_key").select("doc_id", "text", "row_key", "found")


def _contexts(keyed: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes before (reversed) and after each wanted anchor."""

    def make(batch: pa.RecordBatch) -> dict:
        out = {"anchor": [], "row_key": [], "place": [], "before": [], "after": []}
        for key, data, found in zip(
            batch["row_key"].to_pylist(), texts_as_bytes(batch["text"]), batch["found"].to_pylist(), strict=True
        ):
            for one in found:
                x = one["place"]
                low, high = _surroundings(x, len(data))
                for column, value in zip(
                    out.values(), (one["anchor"], key, x, data[low:x][::-1], data[x:high]), strict=True
                ):
                    column.append(value)
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary())
        return {name: pa.array(values, kind) for (name, values), kind in zip(out.items(), kinds, strict=True)}

    return map_batches(
        _with_anchors(keyed, wanted),
        make,
        "anchor long, row_key long, place long, before binary, after binary",
        at_once=_TEXTS,
    )


def _blocks(keyed: DataFrame, wanted: DataFrame) -> DataFrame:
    """Surroundings of the wanted anchors, up to ``GROUP`` in a row.

    ``around`` holds ``_AROUND`` bytes for each, with the anchor always at the same
    offset; those in [first, last) are text.
    """
    size = GROUP

    def make(batch: pa.RecordBatch) -> dict:
        rows = []
        for part in in_parts(batch, _TEXTS):
            for key, data, found in zip(
                part["row_key"].to_pylist(), texts_as_bytes(part["text"]), part["found"].to_pylist(), strict=True
            ):
                for x in (one["place"] for one in found):
                    low, high = _surroundings(x, len(data))
                    first = low - x + _CHOICES - 1
                    padded = (bytes(first) + data[low:high]).ljust(_AROUND, b"\0")
                    rows.append((key, x, first, first + high - low, padded))
        parts = [list(zip(*rows[i : i + size], strict=True)) for i in range(0, len(rows), size)]
        out = {
            name: pa.array([part[i] for part in parts], pa.list_(pa.int64()))
            for i, name in enumerate(("row_keys", "places", "first", "last"))
        }
        return {**out, "around": pa.array([b"".join(part[4]) for part in parts], pa.binary())}

    schema = "row_keys array<long>, places array<long>, first array<long>, last array<long>, around binary"
    return map_batches(_with_anchors(keyed, wanted), make, schema)


def _run_hashes(block: dict, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Per occurrence and run of ``width`` neighbouring strings of ``LENGTH`` bytes that
    hold the anchor: the hash of what they share, and whether that lies in the text.

    Column 0 starts with the string that begins at the anchor. Equal hashes in different
    columns are not expected, as a byte's weight depends on its distance to the anchor.
    """
    data = np.frombuffer(block["around"], np.uint8).reshape(-1, _AROUND)
    sums = np.zeros((len(data), _AROUND + 1), np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(_AROUND), axis=1, out=sums[:, 1:])
    nearest = np.arange(0, _CHOICES, width)
    farthest = np.minimum(nearest + width, _CHOICES) - 1
    start, end = _CHOICES - 1 - nearest, _AROUND - farthest
    inside = (start >= np.array(block["first"])[:, None]) & (end <= np.array(block["last"])[:, None])
    return mix(sums[:, end] - sums[:, start]), inside


def _held(block: dict, width: int) -> np.ndarray:
    """Which runs of a block are among its ``held`` hashes."""
    hashes, inside = _run_hashes(block, width)
    return inside & np.isin(hashes, np.array(block["held"], np.int64).view(np.uint64))


def _single_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    for i in range(batch.num_rows):
        yield batch.slice(i, 1).to_pylist()[0]


def _with_repeated(blocks: DataFrame, rows: DataFrame, width: int) -> DataFrame:
    """Blocks with the hashes of their runs that occur more than once in all ``rows``.

    Each block counts its own first, so that a hash has at most one row per block. Rows
    that come with the hashes of wider runs count only what lies in these.
    """
    narrow = "held" in rows.columns

    def make(batch: pa.RecordBatch) -> dict:
        ids, keys, times = [], [], []
        for block in _single_rows(batch):
            hashes, inside = _run_hashes(block, width)
            if narrow:
                inside &= np.repeat(_held(block, _RUN), _RUN, axis=1)[:, :_CHOICES]
            found, counts = np.unique(hashes[inside], return_counts=True)
            ids.append(np.full(len(found), block["block"], np.int64))
            keys.append(found.view(np.int64))
            times.append(counts.astype(np.int64))
        return {k: np.concatenate(v) for k, v in (("block", ids), ("hash", keys), ("times", times))}

    counted = map_batches(rows, make, "block long, hash long, times long")
    held = (
        counted.withColumn("total", F.sum("times").over(Window.partitionBy("hash")))
        .where("total > 1")
        .groupBy("block")
        .agg(F.collect_list("hash").alias("held"))
    )
    return blocks.join(held, "block")


def _compared_in_blocks(blocks: DataFrame) -> DataFrame:
    """Repeated spans around anchors with any number of occurrences.

    No task needs all occurrences of an anchor: strings are compared by hash, and only
    those in a run whose common part is repeated.
    """

    def make(batch: pa.RecordBatch) -> dict:
        keys, lows, highs = [], [], []
        for block in _single_rows(batch):
            held = _held(block, 1)
            some = held.any(axis=1)
            # All these strings hold the anchor, so together they cover one span.
            nearest, farthest = held.argmax(axis=1), _CHOICES - 1 - held[:, ::-1].argmax(axis=1)
            places = np.array(block["places"], np.int64)
            keys.append(np.array(block["row_keys"], np.int64)[some])
            lows.append((places - farthest)[some])
            highs.append((places - nearest + LENGTH)[some])
        return {k: np.concatenate(v) for k, v in (("row_key", keys), ("low", lows), ("high", highs))}

    in_runs = _with_repeated(blocks, blocks, _RUN)
    return map_batches(_with_repeated(blocks, in_runs, 1), make, "row_key long, low long, high long")


def _removed_runs(spans: pa.ListArray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The maximal runs that the packed spans of each text cover: where they start and end
    in their text, end to end for all texts, and how many there are up to each text's end."""
    text = np.repeat(np.arange(len(sizes)), spans.value_lengths().fill_null(0).to_numpy())
    packed = spans.flatten().to_numpy()
    # Texts are laid out in a row with a byte between them, so that no run leaves its text.
    begins = np.cumsum(sizes + 1) - sizes - 1
    low = packed // _WIDTHS
    high = np.minimum(low + packed % _WIDTHS, sizes[text]) + begins[text]
    low += begins[text]
    order = np.argsort(low)
    low, high, text = low[order], np.maximum.accumulate(high[order]), text[order]
    opens, closes = np.ones(len(low), bool), np.ones(len(low), bool)
    opens[1:] = low[1:] > high[:-1]
    closes[:-1] = opens[1:]
    text = text[opens]
    ends = np.searchsorted(text, np.arange(len(sizes)), side="right")
    return low[opens] - begins[text], high[closes] - begins[text], ends


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte covered by a 200-byte string that also starts anywhere else.

    Whole texts are taken as UTF-8 bytes; matches never cross documents, but may lie in
    one document and overlap. Strings are judged on the input. Returns one row per input
    row: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, removed``, the last being the
    maximal removed runs as an array of ``(low, high)``. Null and empty texts have 0 bytes.
    A row that repeats another removes it as any copy does.

    Only anchors are shuffled, not all suffixes. Anchors that occur once end there. If all
    occurrences share their whole surroundings, these are repeated. The remaining
    surroundings are sorted into a suffix array per anchor, whose common-prefix tree gives
    all maximal repeats. Anchors with more than ``GROUP`` occurrences are spread over
    tasks instead, which compare hashes of the strings around them.
    """
    keyed = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("doc_id", "text").alias("row_key"))
    texts = keyed.where(F.octet_length("text") >= LENGTH).select("row_key", "text")
    found = _anchored(texts)
    # One pass over the shuffled anchors counts and keeps them, so that texts are searched once.
    same = Window.partitionBy("anchor")
    repeated = (
        found.withColumn("times", F.count("*").over(same))
        .withColumn("mixed", F.min("around").over(same) != F.max("around").over(same))
        .where("times > 1")
        .select("anchor", "row_key", "place", "around", "mixed", (F.col("times") > GROUP).alias("common"))
    )
    occurrences = materialize(repeated, "repeated_anchors")
    alike = occurrences.where("mixed").groupBy("anchor", "around", "common").agg(
        F.count("*").alias("times"), F.min(F.struct("row_key", "place")).alias("one")
    )
    # One occurrence stands for all with the same surroundings.
    wanted = alike.select("anchor", "one.row_key", "one.place", "common")
    partial = _compared(_contexts(keyed, wanted.where("not common")))
    if not occurrences.where("mixed and common").isEmpty():
        blocks = _blocks(keyed, wanted.where("common")).withColumn("block", F.monotonically_increasing_id())
        partial = partial.union(_compared_in_blocks(materialize(blocks, "common_surroundings")))
    whole = (
        occurrences.join(alike.where("times > 1").select("anchor", "around", "times"), ["anchor", "around"], "left")
        .where("not mixed or times > 1")
        .select("row_key", F.greatest(F.col("place") - (_CHOICES - 1), F.lit(0)).alias("low"), (F.col("place") + LENGTH).alias("high"))
    )
    # A span is one number, as many of them are collected for each text.
    packed = F.col("low") * _WIDTHS + F.col("high") - F.col("low")
    spans = whole.union(partial).groupBy("row_key").agg(F.collect_set(packed).alias("spans"))

    def make(batch: pa.RecordBatch) -> dict:
        texts = texts_as_bytes(batch["text"])
        sizes = np.array([len(x) for x in texts], np.int64)
        low, high, ends = _removed_runs(batch["spans"], sizes)
        kept = []
        for data, first, last in zip(texts, [0, *ends[:-1].tolist()], ends.tolist(), strict=True):
            whole, at = hashlib.sha256(), 0
            view = memoryview(data)
            for a, b in zip(low[first:last].tolist(), high[first:last].tolist(), strict=True):
                whole.update(view[at:a])
                at = b
            whole.update(view[at:])
            kept.append(whole.hexdigest())
        offsets = np.concatenate([[0], ends])
        removed = np.concatenate([[0], np.cumsum(high - low)])[offsets]
        runs = pa.StructArray.from_arrays([pa.array(low), pa.array(high)], ["low", "high"])
        return {
            "doc_id": batch["doc_id"],
            "n_bytes": sizes,
            "n_removed": np.diff(removed),
            "n_spans": np.diff(offsets),
            "kept_sha256": pa.array(kept, pa.string()),
            "removed": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs),
        }

    return map_batches(
        keyed.join(spans, "row_key", "left").select("doc_id", "text", "spans"),
        make,
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
        "removed array<struct<low: long, high: long>>",
        at_once=_TEXTS,
    )


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of ``documents`` without repeated passages, as digests."""
    return remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("removed")
