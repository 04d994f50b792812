"""Align the tokens that two tokenizers give for the same text."""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from farebox.llm.text import map_batches, map_groups
from farebox.llm.tokens import ByteLevelTokenizer, WordCache, pieces_of, ragged, words_of
from farebox.session import materialize

# Longer texts are cut into byte ranges of about this many characters, for several tasks.
PIECE = 1 << 20
# Neighbouring fragments that one task joins.
FAN_IN = 16
_TOGETHER = 1 << 19

_ID_BITS = 20
_LINKS = "array<struct<a:int,b:int,times:int>>"
_RESULT = f"doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links {_LINKS}"


def _piece_bytes(piece: str) -> bytes:
    """The bytes that a piece of a piece vocabulary stands for."""
    if len(piece) == 6 and piece.startswith("<0x"):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("▁", " ").encode()


@functools.cache
def _words(byte_level: str, pieces: str) -> tuple[WordCache, np.ndarray, np.ndarray]:
    """For each word after a space: both tokenizers' ids, and whether their bytes differ
    from the word's; such a word has no ids. With the byte lengths of all tokens. Kept
    for all tasks of a worker process."""
    first = ByteLevelTokenizer(byte_level, special_as_text=True)
    second = SentencePieceProcessor(model_file=pieces)
    second_bytes = [_piece_bytes(second.id_to_piece(i)) for i in range(second.get_piece_size())]

    def encode(words: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        joined = first.encode_words([x for x in words if not x[:1].isspace()])
        alone = first.encode([" " + x for x in words if x[:1].isspace()])
        rows = [iter(np.split(ids, np.cumsum(lengths)[:-1])) if len(lengths) else iter(()) for ids, lengths in (joined, alone)]
        a = [next(rows[x[:1].isspace()]).tolist() for x in words]
        b = second.encode(words, num_threads=1)
        differs = []
        for i, word in enumerate(words):
            data = b" " + word.encode()
            differs.append(
                b"".join(map(first.token_bytes.__getitem__, a[i])) != data
                or b"".join(map(second_bytes.__getitem__, b[i])) != data
            )
            if differs[-1]:
                a[i], b[i] = [], []
        return [ragged(a), ragged(b), (np.array(differs, np.int64), np.ones(len(words), np.int64))]

    return WordCache(encode, 6 << 20), first.token_lengths, np.array([len(x) for x in second_bytes])


def _number_texts() -> np.ndarray:
    """The decimal digits of every id, right-aligned, with zero bytes before them."""
    texts = np.zeros((1 << _ID_BITS, 8), np.uint8)
    ids = np.arange(1 << _ID_BITS)
    for place in range(7):
        texts[:, 6 - place] = np.where((ids >= 10**place) | (place == 0), ids // 10**place % 10 + 48, 0)
    return texts


_number_texts = functools.cache(_number_texts)


def _grouped(a: np.ndarray, in_a: np.ndarray, b: np.ndarray, in_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """From ids and their group numbers: every group as text ``a1,a2|b1;`` (bytes), the
    text's length per group, the links' codes, and their number per group."""
    n = int(in_a[-1]) + 1 if len(a) else 0
    n_a, n_b = np.bincount(in_a, minlength=n), np.bincount(in_b, minlength=n)
    before_a, before_b = np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b
    ids = np.empty(len(a) + len(b), np.int64)
    ids[np.arange(len(a)) + before_b[in_a]] = a
    ids[np.arange(len(b)) + (before_a + n_a)[in_b]] = b
    texts = _number_texts()[ids]
    texts[:, 7] = ord(",")
    ends = before_a + before_b + n_a
    texts[ends - 1, 7] = ord("|")
    texts[ends + n_b - 1, 7] = ord(";")
    sizes = np.add.reduceat(np.count_nonzero(texts, axis=1), before_a + before_b) if n else n_a
    links = n_b[in_a]
    partner = np.arange(int(links.sum())) - np.repeat(np.cumsum(links) - links - before_b[in_a], links)
    return texts[texts != 0], sizes, np.repeat(a, links) << _ID_BITS | b[partner], n_a * n_b


def _shared_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which tokens of each side end where one of the other side does."""
    at = np.minimum(np.searchsorted(a_ends, b_ends), len(a_ends) - 1)
    b_shared = a_ends[at] == b_ends if len(a_ends) else np.zeros(len(b_ends), bool)
    a_shared = np.zeros(len(a_ends), bool)
    a_shared[at[b_shared]] = True
    return a_shared, b_shared


def _groups_of(shared: np.ndarray) -> np.ndarray:
    return np.cumsum(shared) - shared


@dataclass
class Fragment:
    """The tokens that end in one byte range of a text, aligned as far as it can tell.

    ``head`` holds both sides' ids up to the first end they share, where the group may
    have begun before the range; ``tail`` the ids after the last one. What lies between
    are closed groups: their text, number, and links with how often they occur. A range
    without a shared end is all ``head`` and not ``closed``.
    """

    head: tuple[np.ndarray, np.ndarray]
    closed: bool = False
    tail: tuple[np.ndarray, np.ndarray] = field(default_factory=lambda: (np.empty(0, np.int64),) * 2)
    text: bytes = b""
    n_groups: int = 0
    n_ids: tuple[int, int] = (0, 0)
    links: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    times: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    @classmethod
    def of(cls, a: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_ends: np.ndarray) -> Fragment:
        """From the ids and byte ends of the tokens that end in a range."""
        a_shared, b_shared = _shared_ends(a_ends, b_ends)
        if not a_shared.any():
            return cls((a, b))
        first, last = zip(*[(x[0] + 1, x[-1] + 1) for x in map(np.flatnonzero, (a_shared, b_shared))], strict=True)
        inner = [x[i:j] for x, i, j in zip((a, b), first, last, strict=True)]
        groups = [_groups_of(x[i:j]) for x, i, j in zip((a_shared, b_shared), first, last, strict=True)]
        text, sizes, links, _ = _grouped(inner[0], groups[0], inner[1], groups[1])
        return cls(
            (a[: first[0]], b[: first[1]]),
            True,
            (a[last[0] :], b[last[1] :]),
            text.tobytes(),
            len(sizes),
            (len(inner[0]), len(inner[1])),
            *np.unique(links, return_counts=True),
        )

    def __add__(self, right: Fragment) -> Fragment:
        """The fragment of both ranges, ``right`` following this one. Associative."""
        if not right.closed or not self.closed:
            left = self.tail if self.closed else self.head
            joined = tuple(np.concatenate(x) for x in zip(left, right.head, strict=True))
            whole = self if self.closed else right
            head, tail = (self.head, joined) if self.closed else (joined, right.tail)
            return Fragment(head, self.closed or right.closed, tail, whole.text, whole.n_groups, whole.n_ids, whole.links, whole.times)
        a, b = (np.concatenate(x) for x in zip(self.tail, right.head, strict=True))
        text, _, links, _ = _grouped(a, np.zeros(len(a), np.int64), b, np.zeros(len(b), np.int64))
        every = np.concatenate([self.links, links, right.links])
        times = np.concatenate([self.times, np.ones(len(links), np.int64), right.times])
        distinct, at = np.unique(every, return_inverse=True)
        return Fragment(
            self.head,
            True,
            right.tail,
            self.text + text.tobytes() + right.text,
            self.n_groups + 1 + right.n_groups,
            (self.n_ids[0] + len(a) + right.n_ids[0], self.n_ids[1] + len(b) + right.n_ids[1]),
            distinct,
            np.bincount(at, times, len(distinct)).astype(np.int64),
        )

    def row(self) -> dict:
        """As plain values, for a table."""
        arrays = {"head_a": self.head[0], "head_b": self.head[1], "tail_a": self.tail[0], "tail_b": self.tail[1], "codes": self.links, "times": self.times}
        return {k: v.astype("<i8").tobytes() for k, v in arrays.items()} | {
            "closed": self.closed, "text": self.text, "n_groups": self.n_groups, "in_a": self.n_ids[0], "in_b": self.n_ids[1]
        }

    @classmethod
    def of_row(cls, row: dict) -> Fragment:
        v = {k: np.frombuffer(row[k], "<i8") for k in ("head_a", "head_b", "tail_a", "tail_b", "codes", "times")}
        return cls(
            (v["head_a"], v["head_b"]), row["closed"], (v["tail_a"], v["tail_b"]), row["text"], row["n_groups"],
            (row["in_a"], row["in_b"]), v["codes"], v["times"],
        )


_FRAGMENT = (
    "head_a binary, head_b binary, tail_a binary, tail_b binary, codes binary, times binary, "
    "closed boolean, text binary, n_groups long, in_a long, in_b long"
)
_START = Fragment((np.empty(0, np.int64),) * 2, True)


def _links_column(codes: np.ndarray, times: np.ndarray, sizes: np.ndarray) -> pa.Array:
    a, b = codes >> _ID_BITS & (1 << _ID_BITS) - 1, codes & (1 << _ID_BITS) - 1
    rows = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (a, b, times)], ["a", "b", "times"])
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), rows)


def _tokens_of(texts: list[str], byte_level: str, pieces: str):
    """Both sides' ids, byte ends and text numbers; and which texts have a word whose
    token bytes differ from it."""
    cache, *lengths = _words(byte_level, pieces)
    words = [words_of(x) if x else [] for x in texts]
    rows = cache.look_up([w for x in words for w in x])
    of_word = np.repeat(np.arange(len(texts)), [len(x) for x in words])
    if not len(rows):
        return [(np.empty(0, np.int64),) * 3] * 2, np.zeros(len(texts), bool)
    differs = np.bincount(of_word, cache.columns[2].take(rows)[0], minlength=len(texts)) > 0
    sides = []
    for column, token_lengths in zip(cache.columns[:2], lengths, strict=True):
        ids, counts = column.take(rows)
        of = np.repeat(of_word, counts)
        keep = ~differs[of]
        ids, of = ids[keep], of[keep]
        sides.append((ids, np.cumsum(token_lengths[ids]), of))
    return sides, differs


def _align_short(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Align texts that one task takes whole, many at a time."""

    def make(ids: list, texts: list[str]) -> pa.RecordBatch:
        (a, a_ends, of_a), (b, b_ends, of_b) = _tokens_of(texts, byte_level, pieces)[0]
        n = len(texts)
        a_shared, b_shared = _shared_ends(a_ends, b_ends)
        text, sizes, links, per_group = _grouped(a, _groups_of(a_shared), b, _groups_of(b_shared))
        of_group = of_a[a_shared]
        ends = np.cumsum(np.bincount(of_group, sizes, minlength=n).astype(np.int64))
        data = memoryview(text)
        codes, times = np.unique(np.repeat(of_group, per_group) << 2 * _ID_BITS | links, return_counts=True)
        digests = [hashlib.sha256(data[x : y - 1]).hexdigest() if y > x else "" for x, y in zip([0, *ends[:-1]], ends, strict=True)]
        return pa.RecordBatch.from_pydict(
            {
                "doc_id": pa.array(ids, pa.int64()),
                "n_a": np.bincount(of_a, minlength=n),
                "n_b": np.bincount(of_b, minlength=n),
                "n_groups": np.bincount(of_group, minlength=n),
                "n_links": np.bincount(of_group, per_group, minlength=n).astype(np.int64),
                "groups_sha256": digests,
                "links": _links_column(codes, times, np.bincount(codes >> 2 * _ID_BITS, minlength=n)),
            }
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, size = [], [], 0
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                ids.append(doc)
                texts.append(text or "")
                size += len(texts[-1])
                if size >= _TOGETHER:
                    yield make(ids, texts)
                    ids, texts, size = [], [], 0
            if ids:
                yield make(ids, texts)

    return docs.select("doc_id", "text").mapInArrow(run, _RESULT)


def _align_long(docs: DataFrame, byte_level: str, pieces: str, piece: int) -> DataFrame:
    """Align texts in byte ranges and join the fragments in a tree of tasks."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                for i, part in enumerate(pieces_of(row["text"], piece)):
                    yield pa.RecordBatch.from_pylist([{"row": row["row"], "doc_id": row["doc_id"], "nth": i, "part": part}])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                (first, second), differs = _tokens_of([row["part"]], byte_level, pieces)
                found = Fragment.of(*first[:2], *second[:2]).row()
                yield pa.RecordBatch.from_pylist(
                    [{"row": row["row"], "doc_id": row["doc_id"], "nth": row["nth"], "differs": bool(differs[0]), **found}]
                )

    def join(table: pa.Table, starts: np.ndarray) -> dict:
        out = []
        for low, high in zip(starts[:-1], starts[1:], strict=True):
            rows = sorted(table.slice(low, high - low).to_pylist(), key=lambda r: r["nth"])
            whole = functools.reduce(Fragment.__add__, map(Fragment.of_row, rows))
            own = {"row": rows[0]["row"], "doc_id": rows[0]["doc_id"], "nth": rows[0]["nth"] // FAN_IN, "differs": any(r["differs"] for r in rows)}
            out.append(own | whole.row())
        return {k: [r[k] for r in out] for k in out[0]}

    def finish(batch: pa.RecordBatch) -> dict:
        out = {k: [] for k in ("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")}
        links = []
        for row in batch.to_pylist():
            # A text starts where both sides do: that closes its first group.
            whole = _START if row["differs"] else _START + Fragment.of_row(row)
            found = [row["doc_id"], *whole.n_ids, whole.n_groups, int(whole.times.sum())]
            digest = hashlib.sha256(whole.text[:-1]).hexdigest() if whole.n_groups else ""
            for k, v in zip(out, [*found, digest], strict=True):
                out[k].append(v)
            links.append(whole)
        codes, times = (np.concatenate([getattr(x, k) for x in links]) for k in ("links", "times"))
        return out | {"doc_id": pa.array(out["doc_id"], pa.int64()), "links": _links_column(codes, times, np.array([len(x.links) for x in links]))}

    schema = f"row long, doc_id long, nth long, differs boolean, {_FRAGMENT}"
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    parts = materialize(numbered.mapInArrow(cut, "row long, doc_id long, nth long, part string"), "text_parts")
    fragments = materialize(parts.repartition("row", "nth").mapInArrow(align, schema), "fragments")
    while fragments.where("nth > 0").limit(1).count():
        keyed = fragments.withColumn("key", F.xxhash64("row", F.floor(F.col("nth") / FAN_IN)))
        fragments = materialize(map_groups(keyed, "key", join, schema), "fragments")
    return map_batches(fragments, finish, _RESULT)


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, piece: int = PIECE) -> DataFrame:
    """Align two tokenizers' tokens of every whole text, and count the links.

    A space and the text are encoded by the byte-level tokenizer file ``byte_level`` (A)
    and by the piece model file ``pieces`` (B); both files are at the same place on every
    executor. Byte offsets where tokens of both end cut the tokens into groups; all A-B
    pairs within a group are links. The count of a link is the number of documents that
    hold one between the same two ids.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row: ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``.
    ``n_best`` counts the links with the highest count of their A id, ties included;
    ``count_sum`` adds the counts of all links; the checksum is that of the groups' ids
    (``a1,a2|b1;a3|b2,b3``). Null and empty texts have no tokens, nor has a text whose
    token bytes differ from it; their values are 0 and ''. Rows that repeat a document
    count as documents of their own.

    Texts of over ``piece`` characters are cut, where a single space allows it, into byte
    ranges for several tasks, and their fragments are joined in a tree.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    long = F.coalesce(F.length("text") > piece, F.lit(False))
    found = _align_short(docs.where(~long), byte_level, pieces).union(_align_long(docs.where(long), byte_level, pieces, piece))
    aligned = materialize(found.withColumn("row", F.monotonically_increasing_id()), "aligned")

    counted = aligned.select(F.inline("links")).groupBy("a", "b").agg(F.count("*").alias("n_docs"))
    counted = materialize(counted, "link_counts")
    highest = counted.groupBy(F.col("a").alias("of")).agg(F.max("n_docs").alias("highest"))
    counts = counted.join(highest, F.col("a") == F.col("of")).select("a", "b", "n_docs", (F.col("n_docs") == F.col("highest")).alias("best"))
    counts = materialize(counts, "link_counts")
    # The counts grow with the corpus, so they are never broadcast; skewed pairs are split.
    sums = (
        aligned.select(F.col("row").alias("of_row"), F.inline("links"))
        .join(counts.hint("merge"), ["a", "b"])
        .groupBy("of_row")
        .agg(
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("times") * F.col("n_docs")).alias("count_sum"),
        )
    )
    none = F.lit(0).cast("long")
    return aligned.join(sums, F.col("row") == F.col("of_row"), "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", none).alias("n_best"), F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256",
    )


def document_token_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token links between a byte-level and a piece vocabulary over ``documents``."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokens(
        spark.read.parquet(f"{sf_dir}/documents.parquet"),
        os.path.join(folder, "byte_bpe_50k.json"),
        os.path.join(folder, "piece_bpe_32k.model"),
    )
