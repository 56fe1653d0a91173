"""Packing of tokenised documents into fixed windows with a controlled mixture of sources.

Documents are dealt into blocks of bounded size.  Within a block every source has a
queue, and deficit round-robin fills the windows: each window credits a source with
its target share, takes that many tokens, and carries what is missing to the next.
A block starts with the credit that earlier blocks left open, which is known from
the sizes per block and source before any text is tokenised.
"""

from __future__ import annotations

import os
import zlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from marketpulse.llm.blocks import block_count, read_table
from marketpulse.llm.words import text_slices

BLOCK_BYTES = 8 << 20
CHUNKS_AT_ONCE = 4096
#: Chunks of up to KNOWN_BYTES whose ids a worker remembers.
KNOWN_CHUNKS, KNOWN_BYTES = 1 << 18, 32
TOKENIZER_FILE = "byte_bpe_50k.json"
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "source string, ids array<int>")


#: Bytes that can end a white-space character, in ASCII or in UTF-8.
_SPACE_ENDS = np.zeros(256, bool)
_SPACE_ENDS[[*range(0x09, 0x0E), *range(0x1C, 0x21), *range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = True
_SPACES = np.isin(np.arange(256), [*range(0x09, 0x0E), 0x20])
_WORD_ENDS = np.array([chr(b).isalnum() and b < 0x80 for b in range(256)])
_MARKS = np.array([0x20 < b < 0x7F and not chr(b).isalnum() for b in range(256)])


class _Known:
    """Chunks that a worker has encoded, with their ids: most words of a block occur in earlier ones too."""

    def __init__(self):
        self.chunks, self.ids = pa.array([], pa.large_string()), np.zeros(0, "<u4")
        self.sizes, self.uses = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encoded(self, chunks: pa.LargeStringArray, tok: Tokenizer, widths: np.ndarray) -> tuple[np.ndarray, ...]:
        """What ``_encoded_chunks`` gives for distinct chunks; only new ones are encoded."""
        found = pc.index_in(chunks, value_set=self.chunks)
        new = found.is_null().to_numpy(zero_copy_only=False)
        place = found.fill_null(0).to_numpy().astype(np.int64)
        place[new] = len(self.chunks) + np.arange(new.sum())
        fresh = chunks.filter(pa.array(new))
        ids, starts, sizes = _encoded_chunks(fresh, tok, widths)
        starts = np.concatenate([np.cumsum(self.sizes) - self.sizes, starts + len(self.ids)])
        ids, sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])
        self._keep(pa.concat_arrays([self.chunks, fresh]), ids, starts, sizes, place)
        return ids, starts[place], sizes[place]

    def _keep(self, chunks: pa.LargeStringArray, ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray, used: np.ndarray) -> None:
        """Remember the short chunks; once they are too many, the half that was used most."""
        uses = np.append(self.uses, np.zeros(len(chunks) - len(self.uses), np.int64))
        uses[used] += 1
        kept = np.flatnonzero(pc.less_equal(pc.binary_length(chunks), KNOWN_BYTES).to_numpy(zero_copy_only=False))
        if len(kept) > KNOWN_CHUNKS:
            kept = kept[np.argsort(-uses[kept], kind="stable")[:KNOWN_CHUNKS // 2]]
            uses //= 2
        self.chunks, self.ids = chunks.take(pa.array(kept)), _gathered(ids, starts[kept], sizes[kept])
        self.sizes, self.uses = sizes[kept], uses[kept]


@lru_cache(maxsize=2)
def _known(path: str) -> _Known:
    """The chunks that this worker knows for the tokenizer of ``path``."""
    return _Known()


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> tuple[Tokenizer, np.ndarray | None]:
    """The tokenizer, and how many bytes each id stands for if it works on bytes and never joins certain neighbours."""
    tok = Tokenizer.from_file(path)
    split, vocabulary = tok.pre_tokenizer, tok.get_vocab()
    if not (isinstance(split, ByteLevel) and split.use_regex and not split.add_prefix_space and tok.normalizer is None
            and vocabulary.keys() >= set(ByteLevel.alphabet())):
        return tok, None
    widths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    widths[list(vocabulary.values())] = [len(token) for token in vocabulary]
    return tok, widths


def _chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The texts cut between words, marks and the white space after them, and the number of chunks of each."""
    binary = texts.cast(pa.large_binary())
    ends = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset:binary.offset + len(binary) + 1]
    data = np.frombuffer(binary.buffers()[2], np.uint8)[ends[0]:ends[-1]] if binary.buffers()[2] else np.zeros(0, np.uint8)
    ends = ends - ends[0]
    cut = np.zeros(len(data) + 1, bool)
    word = _WORD_ENDS[data]
    word[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)  # the accented letters of Latin-1
    cut[1:-1] = (_SPACES[data[1:]] & (word[:-1] | ~_SPACE_ENDS[data[:-1]])) | (_MARKS[data[1:]] & word[:-1])
    cut[ends] = True
    at = np.flatnonzero(cut)
    chunks = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at), pa.py_buffer(np.ascontiguousarray(data)))
    return chunks, np.diff(np.searchsorted(at, ends))


def _encoded(texts: list[str], tok: Tokenizer) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in one array, and how many each has."""
    found = [e.ids for e in tok.encode_batch_fast(texts, add_special_tokens=False)]
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    return np.fromiter(chain.from_iterable(found), "<u4", int(sizes.sum())), sizes


def _gathered(ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ids of several chunks, one after the other."""
    return ids[np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)]


def _encoded_chunks(chunks: pa.LargeStringArray, tok: Tokenizer, widths: np.ndarray) -> tuple[np.ndarray, ...]:
    """All ids, and for each chunk where its own begin and how many they are.

    Chunks that begin with a space and do not end with white space are encoded as one
    running text, which is cheaper than one call each; the bytes of the ids tell where
    each chunk ends.
    """
    ends = np.frombuffer(chunks.buffers()[1], np.int64)[chunks.offset:chunks.offset + len(chunks) + 1]
    data = np.frombuffer(chunks.buffers()[2], np.uint8) if len(chunks) else np.zeros(0, np.uint8)
    full = np.diff(ends) > 0
    joined = full.copy()
    joined[full] = (data[ends[:-1][full]] == 0x20) & ~_SPACE_ENDS[data[ends[1:][full] - 1]]
    sizes, parts = np.zeros(len(chunks), np.int64), []
    order = np.concatenate([np.flatnonzero(joined), np.flatnonzero(~joined)])
    run = chunks.filter(pa.array(joined))
    for at in range(0, len(run), CHUNKS_AT_ONCE):
        words = run[at:at + CHUNKS_AT_ONCE].to_pylist()
        ids, _ = _encoded(["".join(words)], tok)
        borders = np.cumsum([len(word.encode()) for word in words])
        parts.append(ids)
        sizes[order[at:at + len(words)]] = np.diff(np.searchsorted(np.cumsum(widths[ids]), borders, "right"), prepend=0)
    rest = chunks.filter(pa.array(~joined))
    for at in range(0, len(rest), CHUNKS_AT_ONCE):
        ids, own = _encoded(rest[at:at + CHUNKS_AT_ONCE].to_pylist(), tok)
        parts.append(ids)
        sizes[order[len(run) + at:len(run) + at + len(own)]] = own
    starts = np.zeros(len(chunks), np.int64)
    starts[order] = np.cumsum(sizes[order]) - sizes[order]
    return np.concatenate([np.zeros(0, "<u4"), *parts]), starts, sizes


def token_ids(texts: pa.Array, tok: Tokenizer, widths: np.ndarray | None, known: _Known | None = None) -> Iterator[np.ndarray]:
    """The ids of each text as the tokenizer gives them without adding special tokens.

    A byte-level tokenizer never joins a character with white space after it, nor a word
    with a mark after it, so each distinct chunk between such places is encoded once,
    and not at all if it is ``known``.
    Texts that spell out a special token, and texts for other tokenizers, are encoded whole.
    """
    whole = np.full(len(texts), widths is None)
    for token in tok.get_added_tokens_decoder().values():
        whole |= pc.match_substring(texts, token.content).to_numpy(zero_copy_only=False)
    chunks, counts = _chunks(pc.if_else(pa.array(whole), "", texts))
    coded = chunks.dictionary_encode()
    codes = coded.indices.to_numpy()
    ids, starts, sizes = (known or _Known()).encoded(coded.dictionary, tok, widths)
    first = 0
    for i, n in enumerate(counts):
        if whole[i]:
            yield _encoded([texts[i].as_py()], tok)[0]
            continue
        own = codes[first:first + n]
        yield _gathered(ids, starts[own], sizes[own])
        first += n


def fill_windows(queues: dict[str, deque], shares: dict[str, float], credit: dict[str, float],
                 size: int, quantum: int | None = None) -> Iterator[tuple[int, int, int, int, int]]:
    """(document, start, length, window, offset) of every piece.

    The source with the most credit is served next, at least ``quantum`` tokens (a 64th of
    a window), so that small sources do not cut documents into crumbs; what it takes too
    much is owed in the next windows.  No source is ever further than that from its part.

    ``queues`` hold [document, length] in order.  A source whose queue is empty
    leaves its part of the window to the source with the largest open credit.
    """
    quantum = quantum or max(size // 64, 1)
    credit = {s: credit.get(s, 0.0) for s in queues}
    taken = {s: 0 for s in queues}  # tokens already used of the first document in the queue
    window, offset = 0, 0
    live = {s for s in queues if queues[s]}
    while live:
        total = sum(shares[s] for s in live) or 1.0
        for s in live:
            credit[s] += size * shares[s] / total
        while live and offset < size:
            source = max(live, key=lambda s: (credit[s], s))
            allowed = min(size - offset, max(int(credit[source]), quantum))
            while allowed and queues[source]:
                doc, length = queues[source][0]
                n = min(allowed, length - taken[source])
                yield doc, taken[source], n, window, offset
                taken[source] += n
                offset += n
                allowed -= n
                credit[source] -= n
                if taken[source] == length:
                    queues[source].popleft()
                    taken[source] = 0
            if not queues[source]:
                live.discard(source)
        window, offset = window + 1, 0


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 1,
                   shares: dict[str, float] | None = None, id_col: str = "doc_id", text_col: str = "text",
                   source_col: str = "source", with_ids: bool = True) -> DataFrame:
    """Pieces of documents in windows of at most ``size`` tokens, every token in exactly one piece.

    ``tokenizer`` is a file that every executor can read.  Each document ends with
    ``end_id``; null and empty texts are that token alone.  ``shares`` gives the
    wanted part of each source by size; by default the corpus's own.  Only the last
    window of a block can be short.  A null source is a source of its own, null ids
    and repeated ids are separate documents.  ``ids`` holds a piece's tokens unless
    ``with_ids`` is off.
    """
    blocks = block_count(docs, text_col, BLOCK_BYTES)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                       F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
                       F.pmod(F.xxhash64(F.col(id_col), F.col(text_col)), F.lit(blocks)).cast("int").alias("block"))
    sizes = rows.groupBy("block", "source").agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("double").alias("bytes"))
    # The windows run over blocks and sources, not over documents.
    per_source = Window.partitionBy("source")
    before = per_source.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    plan = sizes.select(F.col("block").alias("block"), F.col("source").alias("source"), "bytes",
                        F.coalesce(F.sum("bytes").over(before), F.lit(0.0)).alias("before"),
                        F.sum("bytes").over(per_source).alias("total"))

    def pack(texts: pa.Table, plan: pa.Table) -> pa.Table:
        texts = texts.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        end = np.array([end_id], "<u4")
        ids = [np.concatenate([x, end]) for batch in text_slices(texts.select(["text"]).to_batches(), 0)
               for x in token_ids(batch.column(0).fill_null(""), *_tokenizer(tokenizer), _known(tokenizer))]
        texts = texts.drop_columns(["text"])
        names, doc_ids = texts["source"].to_pylist(), texts["doc_id"].to_pylist()
        queues: dict[str, deque] = {}
        for i, name in enumerate(names):
            queues.setdefault(name, deque()).append((i, len(ids[i])))
        known = {r["source"]: r for r in plan.to_pylist()}
        wanted = {s: (shares.get(s, 0.0) if shares else known[s]["total"]) for s in queues}
        whole = sum(wanted.values()) or 1.0
        seen = sum(r["before"] for r in known.values())
        rate = sum(map(len, ids)) / max(sum(r["bytes"] for r in known.values()), 1.0)
        credit = {s: (wanted[s] / whole * seen - known[s]["before"]) * rate for s in queues}
        first = texts["block"][0].as_py() << 32 if len(texts) else 0
        out = [(doc_ids[i], start, n, zlib.crc32(ids[i][start:start + n].tobytes()), len(ids[i]), first + window, offset,
                names[i], ids[i][start:start + n].astype(np.int32) if with_ids else None)
               for i, start, n, window, offset in fill_windows(queues, wanted, credit, size)]
        kinds = [pa.int64()] * 7 + [pa.string(), pa.list_(pa.int32())]
        columns = zip(*out) if out else [[]] * 9
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)],
                        ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "source", "ids"])

    return rows.groupBy("block").cogroup(plan.groupBy("block")).applyInArrow(pack, PIECES)


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document of ``documents`` lies in windows of 2,048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path(), with_ids=False).drop("ids")
