"""Pack tokenized documents into training sequences using best-two-fit bin packing."""

from bisect import bisect_left, bisect_right, insort
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, monotonically_increasing_id

from tenderlake.llm import arrays
from tenderlake.llm.batches import (
    BATCH_BYTES,
    Batches,
    map_batches,
    map_text_batches,
    select_texts,
)
from tenderlake.llm.vocabulary import Vocabulary

SEQUENCE_TOKENS = 2048
POOL_DOCUMENTS = 16_384
_PIECE_KEY = ("doc_id", "piece", "ids")
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SEQUENCE_SCHEMA = (
    "n_tokens long, ids binary,"
    " pieces array<struct<doc_id: long, piece: int, start: long, length: long, offset: long>>"
)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    pool_documents: int = POOL_DOCUMENTS,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most `capacity` tokens.

    Returns one row per sequence: `sequence_id`, `n_tokens`, `ids` and `pieces`. `ids` holds
    little-endian uint32 token ids. `pieces` records each piece's `doc_id`, `piece` index, `start`
    in the document, `length` and `offset` in the sequence. Each document is terminated with
    `end_id`. Only documents longer than a sequence are split, into full pieces and a remainder.

    Token ids are shuffled once, to hash-partition the pieces into about `pool_documents` remainders
    per partition. Each task buffers its remainders and streams full pieces through. Partitioning
    wastes about half a sequence per partition and also randomises the corpus order.

    Null or empty text is encoded as just `end_id`. Duplicate rows and rows with a null `doc_id` are
    packed normally, and pieces of equal length are packed in a deterministic order. Extra columns
    are ignored, and empty input produces no sequences.
    """
    vocabulary = Vocabulary.load(tokenizer_path)
    id_type = np.min_scalar_type(max(vocabulary.size - 1, end_id))

    def tokenize_and_split(batches: Batches) -> Batches:
        encoder = vocabulary.encoder()
        for batch in batches:
            offsets, ids = arrays.from_lists(encoder.encode(batch["text"]))
            terminated_ids = np.insert(ids.astype(id_type), offsets[1:], end_id)
            yield _split_into_pieces(
                batch["doc_id"], np.diff(offsets) + 1, terminated_ids, capacity
            )

    def pack_partition(batches: Batches) -> Batches:
        remainders = []
        for batch in batches:
            is_full = pc.equal(batch["length"], capacity)
            full_pieces = batch.filter(is_full)
            yield _build_sequences(
                full_pieces, np.arange(len(full_pieces) + 1), id_type
            )
            remainders.append(batch.filter(pc.invert(is_full)))
            # Flush an oversized buffer. Only skew from many duplicate rows can trigger this.
            if sum(map(len, remainders)) >= 2 * pool_documents:
                yield from _pack_remainders(remainders, capacity, id_type)
        if remainders:
            yield from _pack_remainders(remainders, capacity, id_type)

    texts_df = select_texts(documents)
    num_partitions = max(1, -(-texts_df.count() // pool_documents))
    # Partition contents and order are deterministic, so task retries assign the same sequence ids.
    pieces_df = map_text_batches(
        texts_df, tokenize_and_split, _PIECE_SCHEMA
    ).repartition(num_partitions, *_PIECE_KEY)
    packed_df = map_batches(
        pieces_df.sortWithinPartitions(*_PIECE_KEY), pack_partition, _SEQUENCE_SCHEMA
    )
    return packed_df.select(monotonically_increasing_id().alias("sequence_id"), "*")


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with its `sequence_id` and its slice of `ids`."""
    piece_token_ids = col("ids").substr(4 * col("offset") + 1, 4 * col("length"))
    return sequences.select("sequence_id", "ids", inline("pieces")).withColumn(
        "ids", piece_token_ids
    )


def best_two_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Pack items into bins by length and return their indices (Friesen and Langston, 1991).

    Each bin is filled by repeatedly adding the longest item that fits. Its shortest item is then
    swapped for the best-fitting pair of unpacked items, if that leaves less free space.
    """
    unpacked, bins = _UnpackedItems(lengths), []
    while unpacked.sizes:
        items, free_space = [], capacity
        while size := unpacked.longest_within(free_space):
            items.append(unpacked.take(size))
            free_space -= size
        shortest = lengths[items[-1]]
        if (
            free_space
            and len(items) > 1
            and sum(pair := unpacked.best_pair(free_space + shortest)) > shortest
        ):
            unpacked.put(items.pop(), shortest)
            items.extend(map(unpacked.take, pair))
        bins.append(items)
    return bins


class _UnpackedItems:
    """Items indexed by length, so search cost depends only on the number of distinct lengths."""

    def __init__(self, lengths: list[int]):
        self.sizes: list[int] = []
        self._items: dict[int, list[int]] = {}
        for item in reversed(range(len(lengths))):
            self.put(item, lengths[item])

    def put(self, item: int, size: int) -> None:
        if size not in self._items:
            insort(self.sizes, size)
        self._items.setdefault(size, []).append(item)

    def take(self, size: int) -> int:
        item = self._items[size].pop()
        if not self._items[size]:
            del self._items[size], self.sizes[bisect_left(self.sizes, size)]
        return item

    def longest_within(self, limit: int) -> int | None:
        idx = bisect_right(self.sizes, limit)
        return self.sizes[idx - 1] if idx else None

    def best_pair(self, limit: int) -> tuple[int, ...]:
        """Return the two item lengths with the largest sum up to `limit`, most balanced on ties."""
        best: tuple[int, ...] = ()
        for shorter in reversed(self.sizes[: bisect_right(self.sizes, limit // 2)]):
            longer = self.longest_within(limit - shorter)
            if shorter + longer > sum(best) and (
                longer > shorter or len(self._items[shorter]) > 1
            ):
                best = (longer, shorter)
                if shorter + longer == limit:
                    break
        return best


def _split_into_pieces(
    doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_offsets = arrays.lengths_to_offsets(-(-lengths // capacity))
    doc_idx = arrays.owners(piece_offsets)
    piece_idx = np.arange(len(doc_idx)) - piece_offsets[doc_idx]
    piece_lengths = np.minimum(lengths[doc_idx] - piece_idx * capacity, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * capacity,
            "length": piece_lengths,
            "ids": arrays.to_blobs(arrays.lengths_to_offsets(piece_lengths), ids),
        }
    )


def _pack_remainders(
    remainders: list[pa.RecordBatch], capacity: int, id_type: np.dtype
) -> Batches:
    """Pack the buffered pieces into sequences, clearing `remainders` in place."""
    pieces = pa.concat_batches(remainders)
    remainders.clear()
    bins = best_two_fit(pieces["length"].to_pylist(), capacity)
    for bin_batch in batched(bins, max(1, BATCH_BYTES // (4 * capacity))):
        offsets, piece_idx = arrays.from_lists(pa.array(bin_batch))
        yield _build_sequences(pieces.take(piece_idx), offsets, id_type)


def _build_sequences(
    pieces: pa.RecordBatch, piece_offsets: np.ndarray, id_type: np.dtype
) -> pa.RecordBatch:
    """Concatenate pieces given in sequence order; `piece_offsets` marks each sequence's start."""
    token_offsets, ids = arrays.from_blobs(pieces["ids"], id_type)
    starts = token_offsets[piece_offsets]
    offset = pa.array(token_offsets[:-1] - starts[arrays.owners(piece_offsets)])
    piece_metadata = pieces.drop_columns("ids").append_column("offset", offset)
    return pa.record_batch(
        {
            "n_tokens": np.diff(starts),
            "ids": arrays.to_blobs(starts, ids.astype("<u4")),
            "pieces": arrays.to_lists(piece_offsets, piece_metadata.to_struct_array()),
        }
    )
