"""Byte-level BPE encoding and decoding. Each distinct word in the corpus is encoded only once.

Texts are split into pre-tokens (*words*) and dictionary-encoded per chunk, with one index (*slot*) per position. The
words of all chunks are exploded and shuffled, the distinct words are encoded, their ids are joined back, and each
chunk is reassembled by position. The slots are most of the data, so they stay in a bucketed table to avoid a shuffle.

The most frequent words would be hot keys in the word shuffle, so a bounded list of them is encoded first and
broadcast. The list comes from a sample. It only affects how a word's ids are looked up, never the ids themselves.
"""

import base64
import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoreduel.errors import DataError
from scoreduel.llm.batches import lengths_to_offsets, rebatch_by_bytes
from scoreduel.llm.documents import DOC_ID, TEXT, utf8_bytes
from scoreduel.operators.frames import create_dataframe, named
from scoreduel.sources.bucketed import write_bucketed
from scoreduel.workspace import scratch_path, scratch_table, shuffle_partitions

# Pre-tokenization regex for the public 50k byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

TOKEN_IDS = "token_ids"
MAX_TOKENS = 1 << 20
FREQUENT_WORDS = 1 << 19
MIN_CHUNK_BYTES = 1 << 22

_MAX_FREQUENT_WORD_BYTES = 32
_SAMPLE_FRACTION = 0.125
_MAX_SAMPLE_ROWS = 100_000
_IDS_PER_ROW = 16
_PIECES_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class Tokenizer:
    """A BPE vocabulary that maps token bytes to ranks (also the token ids), and its pre-tokenization regex."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise DataError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if len(self.ranks) > MAX_TOKENS or not all(
            0 <= rank < MAX_TOKENS for rank in self.ranks.values()
        ):
            raise DataError(
                f"A vocabulary is broadcast, so its ranks must lie below {MAX_TOKENS}"
            )

    @classmethod
    def from_rank_file(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> "Tokenizer":
        """Load a .tiktoken file, in which each line contains a base64-encoded token and its rank."""
        lines = (
            spark.read.text(path)
            .filter("value != ''")
            .limit(MAX_TOKENS + 1)
            .toArrow()["value"]
            .to_pylist()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(str.split, lines)
            },
            pattern,
        )

    def token_table(self, spark: SparkSession) -> DataFrame:
        """Return a (``token``, ``id``) lookup table, materialized so that its data is not embedded in query plans."""
        return scratch_table(
            create_dataframe(spark, self.ranks.items(), "token binary, id int"),
            "tokens",
        )


def encode(
    documents: DataFrame,
    tokenizer: Tokenizer,
    passthrough_cols: Sequence[Column | str] = (DOC_ID,),
    *,
    frequent_words: int = FREQUENT_WORDS,
    chunk_bytes: int | None = None,
) -> DataFrame:
    """Encode each row's full text without special tokens, returning ``passthrough_cols`` and ``token_ids``.

    Null and empty texts produce no tokens. No row key is required, so null or duplicate document ids and duplicate
    rows are preserved, and empty input gives empty output. A passthrough column named ``token_ids`` is replaced.
    Invalid UTF-8 bytes are treated as U+FFFD.

    Each chunk is written as a file and uses about ten times its size in task memory. ``chunk_bytes`` defaults to a
    quarter of the session's input split size.
    """
    spark = documents.sparkSession
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    chunk_bytes = chunk_bytes or max(MIN_CHUNK_BYTES, split_bytes // 4)
    input_df = documents.select(
        F.struct(*passthrough_cols).alias("kept"), utf8_bytes().alias(TEXT)
    )
    ids_expr = _word_encoder(spark.sparkContext.broadcast(tokenizer.ranks))

    top_words = (
        _find_frequent_words(input_df, tokenizer.pattern, frequent_words)
        .withColumn("ids", ids_expr)
        .toArrow()
    )
    top_words = top_words.sort_by([("count", "descending")])
    top_words_bc, top_ids_bc = (
        spark.sparkContext.broadcast(top_words[n].combine_chunks())
        for n in ("word", "ids")
    )

    pretokenize = partial(
        _pretokenize,
        pattern=tokenizer.pattern,
        frequent=top_words_bc,
        chunk_bytes=chunk_bytes,
    )
    slots_df = input_df.mapInArrow(
        pretokenize,
        _build_passthrough_schema(
            input_df, "chunk bigint, slots binary, own_words array<string>"
        ),
    )
    write_options = {"compression": "zstd", "parquet.enable.dictionary": False}
    slots_df = write_bucketed(
        slots_df,
        scratch_path(spark, "word-positions"),
        "chunk",
        shuffle_partitions(spark),
        **write_options,
    )

    exploded_df = slots_df.select(
        F.col("chunk").alias("home"), F.posexplode("own_words").alias("slot", "word")
    )
    words_df = exploded_df.filter(F.col("word").isNotNull()).repartition("word")
    # Both sides of the join read all columns, so Spark can reuse the same shuffle exchange.
    distinct_df = (
        words_df.groupBy("word")
        .agg(F.max(F.col("home") + F.col("slot")).alias("used"))
        .dropna()
        .select("word")
    )
    encoded_words_df = words_df.join(
        distinct_df.withColumn("ids", ids_expr), "word"
    ).drop("word")

    def reassemble_chunk(docs: pa.Table, encoded_words: pa.Table) -> pa.Table:
        return _reassemble(docs, encoded_words, top_ids_bc.value)

    cogrouped = (
        slots_df.select("chunk", "kept", "slots")
        .groupBy("chunk")
        .cogroup(encoded_words_df.groupBy("home"))
    )
    return _unpack_result(
        cogrouped.applyInArrow(
            reassemble_chunk, _build_passthrough_schema(input_df, "result array<int>")
        ),
        TOKEN_IDS,
    )


def decode(
    encoded_df: DataFrame,
    tokenizer: Tokenizer,
    passthrough_cols: Sequence[Column | str] = ("*",),
) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``passthrough_cols`` and the ``decoded`` bytes.

    The ids are exploded and broadcast-joined to the token lookup table, so the tokens stay in order and are
    concatenated without a shuffle. A null array is treated as empty. An array with a null or unknown id gives null.
    """
    # Explode each row into a header row (passthrough columns, no ids) followed by rows of a few ids each.
    # Sending a row to Python costs far more than a hash table probe, so each row's ids get one join per position.
    num_tokens = F.coalesce(F.array_size(TOKEN_IDS), F.lit(0))
    slice_starts = F.sequence(F.lit(1 - _IDS_PER_ROW), num_tokens, F.lit(_IDS_PER_ROW))
    id_slices = F.transform(
        slice_starts,
        lambda start: F.when(start > 0, F.slice(TOKEN_IDS, start, _IDS_PER_ROW)),
    )
    sliced_df = encoded_df.select(
        F.array(F.struct(*passthrough_cols)).alias("kept"), id_slices.alias("ids")
    )
    exploded_df = sliced_df.select(F.inline(F.arrays_zip("kept", "ids")))

    token_table = F.broadcast(tokenizer.token_table(encoded_df.sparkSession))
    tokens = []
    for pos in range(_IDS_PER_ROW):
        lookup_df = token_table.toDF(f"token_{pos}", f"id_{pos}")
        exploded_df = exploded_df.join(
            lookup_df, F.get("ids", pos) == F.col(f"id_{pos}"), "left"
        )
        tokens.append(
            F.when(F.array_size("ids") > pos, F.col(f"token_{pos}")).otherwise(
                F.lit(b"")
            )
        )
    pieces_df = exploded_df.select("kept", F.concat(*tokens).alias("piece"))
    return _unpack_result(
        pieces_df.mapInArrow(
            _concat_pieces, _build_passthrough_schema(pieces_df, "result binary")
        ),
        "decoded",
    )


def merge_pairs(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a word as token ids by repeatedly merging the lowest-ranked adjacent pair, leftmost first on ties."""
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    heap = [
        (rank, i, i + 1, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(word[i : i + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_starts[start], start, end))
        if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, end, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


def _word_encoder(ranks_bc: Broadcast) -> Column:
    @F.arrow_udf("array<int>")
    def encode_words(words: pa.Array) -> pa.Array:
        ranks = ranks_bc.value
        return pa.array(
            [merge_pairs(word, ranks) for word in words.to_pylist()],
            pa.list_(pa.int32()),
        )

    return encode_words(F.col("word").cast("binary"))


def _build_passthrough_schema(df: DataFrame, columns_ddl: str) -> StructType:
    return StructType(
        [df.schema["kept"], *StructType.fromDDL(columns_ddl)]
    ).toNullable()


def _unpack_result(df: DataFrame, output_col: str) -> DataFrame:
    columns = {
        name: F.col("kept")[name]
        for name in df.schema["kept"].dataType.names
        if name.lower() != output_col
    }
    return df.select(named(columns | {output_col: F.col("result")}))


def _find_frequent_words(df: DataFrame, pattern: str, limit: int) -> DataFrame:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in _iter_word_chunks(batches, pattern, MIN_CHUNK_BYTES):
            yield pa.record_batch(words.value_counts().flatten(), ["word", "count"])

    sample_df = df.select(TEXT).sample(
        min(_SAMPLE_FRACTION, _MAX_SAMPLE_ROWS / max(df.count(), 1)), seed=0
    )
    words_df = sample_df.mapInArrow(count_words, "word string, count bigint")
    short_words_df = words_df.filter(F.octet_length("word") <= _MAX_FREQUENT_WORD_BYTES)
    counts_df = short_words_df.groupBy("word").agg(F.sum("count").alias("count"))
    top_words_df = counts_df.orderBy(F.desc("count"), F.length("word"), "word").limit(
        limit
    )
    return top_words_df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def _iter_word_chunks(
    batches: Iterator[pa.RecordBatch], pattern: str, chunk_bytes: int
) -> Iterator[tuple[pa.RecordBatch, pa.ChunkedArray]]:
    """Yield each chunk's record batch and its words, as one array per row."""
    find_words = partial(regex.compile(pattern).findall, concurrent=False)
    for batch in rebatch_by_bytes(batches, TEXT, chunk_bytes):
        texts = (text.as_py().decode(errors="replace") for text in batch[TEXT])
        yield batch, pa.chunked_array(
            [pa.array(find_words(text), pa.string()) for text in texts]
        )
    pa.default_memory_pool().release_unused()


def _pretokenize(
    batches: Iterator[pa.RecordBatch],
    pattern: str,
    frequent: Broadcast,
    chunk_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode each text as one slot index per word. The frequent words occupy the first slots.

    The chunk-local words follow, and are listed in the chunk's first row. Slots are stored in byte-stream-split
    layout, which compresses to little more than their entropy.
    """
    first_chunk_id = TaskContext.get().partitionId() << 32
    for chunk_id, (batch, words) in enumerate(
        _iter_word_chunks(batches, pattern, chunk_bytes), first_chunk_id
    ):
        dict_array = words.combine_chunks().dictionary_encode()
        slot_lookup = (
            pc.index_in(dict_array.dictionary, frequent.value)
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        local_indices = np.flatnonzero(slot_lookup < 0)
        slot_lookup[local_indices] = len(frequent.value) + np.arange(len(local_indices))
        slots_by_doc = np.split(
            slot_lookup[dict_array.indices.to_numpy()],
            lengths_to_offsets([*map(len, words.chunks)])[1:-1],
        )
        columns = {
            "kept": batch["kept"],
            "chunk": np.full(len(batch), chunk_id),
            "slots": pa.array(
                [
                    slots.view(np.uint8).reshape(-1, 4).T.tobytes()
                    for slots in slots_by_doc
                ],
                pa.binary(),
            ),
            "own_words": pa.ListArray.from_arrays(
                [0, *[len(local_indices)] * len(batch)],
                dict_array.dictionary.take(local_indices),
            ),
        }
        yield pa.record_batch(columns)


def _reassemble(
    docs: pa.Table, encoded_words: pa.Table, frequent_ids: pa.Array
) -> pa.Table:
    ids_by_slot = pa.concat_arrays(
        [
            frequent_ids,
            *encoded_words.sort_by("slot")["ids"].cast(frequent_ids.type).chunks,
        ]
    )
    byte_planes = [
        np.frombuffer(slots, np.uint8).reshape(4, -1)
        for slots in docs["slots"].to_pylist()
    ]
    ids_by_position = ids_by_slot.take(np.hstack(byte_planes).T.ravel().view(np.int32))
    doc_offsets = ids_by_position.offsets.take(
        lengths_to_offsets([doc_planes.shape[1] for doc_planes in byte_planes])
    )
    return pa.table(
        {
            "kept": docs["kept"],
            "result": pa.ListArray.from_arrays(doc_offsets, ids_by_position.values),
        }
    )


def _concat_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate the decoded pieces between consecutive header rows into one row per document."""

    def build_output_batch(buffered_batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        passthrough, pieces = pa.concat_batches(buffered_batches).columns
        header_indices = pc.indices_nonzero(passthrough.is_valid()).to_pylist()
        pieces_by_doc = pa.LargeListArray.from_arrays(
            [*header_indices, len(pieces)], pieces
        )
        decoded = pc.binary_join(pieces_by_doc, pa.scalar(b"", pieces.type))
        return pa.record_batch(
            {"kept": passthrough.take(header_indices), "result": decoded}
        )

    buffer, buffered_rows = [], 0
    for batch in batches:
        split_idx = (
            batch["kept"].is_valid().index(True).as_py()
            if buffered_rows >= _PIECES_PER_BATCH
            else -1
        )
        if split_idx >= 0:
            yield build_output_batch([*buffer, batch[:split_idx]])
            buffer = []
            buffered_rows = 0
            batch = batch[split_idx:]
        buffer.append(batch)
        buffered_rows += len(batch)
    if buffered_rows:
        yield build_output_batch(buffer)
