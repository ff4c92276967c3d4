"""Queries that run each corpus operator on a full table in a data folder, reducing large outputs to digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreduel.llm import (
    bpe,
    decontamination,
    language,
    licenses,
    lines,
    search,
    sharding,
    simhash,
    substrings,
    warc,
)
from scoreduel.llm.corpus import read_table, load_standard_tokenizer
from scoreduel.llm.documents import DOC_ID, TEXT, utf8_bytes
from scoreduel.llm.license_texts import BASE_PHRASES
from scoreduel.workspace import scratch_path

EMBEDDING_SCALE = 64
QUERY_EVERY = 20
NEIGHBOURS = 20
FOLDS = 4
HELD_OUT_FOLD = 2
SHARDS = 16


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component (Hamming distance <= 4)."""
    groups = simhash.find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select(
        DOC_ID,
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def exact_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 neighbours by quantised inner product for each embedding whose id is a multiple of 20."""
    vectors = search.quantise_vectors(
        read_table(spark, folder, "embeddings"), "vec_id", "embedding", EMBEDDING_SCALE
    )
    queries = vectors.filter(F.col("id") % QUERY_EVERY == 0)
    return search.top_k(queries, vectors, NEIGHBOURS).withColumnRenamed("id", "vec_id")


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated substrings of 400+ bytes; return per-document removal counts and a digest of the remainder."""
    deduplicated = substrings.remove_repeated_strings(
        read_table(spark, folder, "documents")
    )
    return deduplicated.select(
        DOC_ID,
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using profiles trained on three of four folds plus rows with a null id."""
    documents = read_table(spark, folder, "documents")
    held_out = (F.crc32(F.col(DOC_ID).cast("string")) % FOLDS).eqNullSafe(HELD_OUT_FOLD)
    prediction = language.identify_language(
        language.learn_profiles(documents.filter(~held_out))
    )
    return documents.select(
        DOC_ID,
        held_out.alias("held_out"),
        prediction["lang"].alias("lang_pred"),
        prediction["score"].alias("score"),
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to a WARC archive, read it back and return each record's metadata."""
    path = scratch_path(spark, "web-archive")
    warc.archive_pages(read_table(spark, folder, "pages"), path)
    return warc.read_archive(spark, path).select(
        warc.extract_page_id("WARC-Record-ID").alias("page_id"),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        warc.header_field("WARC-Type").alias("record_type"),
        warc.extract_page_id("WARC-Refers-To").alias("refers_to"),
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    tokenizer = load_standard_tokenizer(spark)
    encoded = bpe.encode(read_table(spark, folder, "documents"), tokenizer)
    token_count = F.size(bpe.TOKEN_IDS).cast("bigint").alias("n_tokens")
    digest = F.sha2(
        F.array_join(F.col(bpe.TOKEN_IDS).cast("array<string>"), " "), 256
    ).alias("ids_sha256")
    decoded = bpe.decode(encoded, tokenizer, [DOC_ID, token_count, digest])
    return decoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarise the matching benchmark items."""
    windows = decontamination.benchmark_windows(read_table(spark, folder, "benchmark"))
    return decontamination.detect_contamination(
        read_table(spark, folder, "documents"), windows
    ).select(
        DOC_ID,
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's match positions for the four base license families, all labels and maximum coverage."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")

    base_matches = F.filter(
        "matches",
        lambda match: match["label"].isin([label for label, _ in BASE_PHRASES]),
    )
    return licenses.scan_licenses(read_table(spark, folder, "documents")).select(
        DOC_ID,
        "n_words",
        F.size(base_matches).cast("bigint").alias("n_base"),
        F.array_min(base_matches["first_word"]).alias("first_word"),
        F.array_max(base_matches["first_word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.coverage"), F.lit(0.0)).alias("score"),
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate three-line windows, keeping first occurrences; return each document's text and line counts."""
    deduplicated = lines.remove_repeated_lines(
        read_table(spark, folder, "documents").select(DOC_ID, TEXT)
    )
    return deduplicated.select(
        F.col("row")[DOC_ID].alias(DOC_ID), "n_lines", "n_removed", TEXT
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size (including a separator), co-locating identical texts."""
    document_stats = read_table(spark, folder, "documents").select(
        DOC_ID,
        (F.length(utf8_bytes()).cast("bigint") + 1).alias("size"),
        F.crc32(utf8_bytes()).alias("text_crc32"),
        F.left(F.sha2(utf8_bytes(), 256), F.lit(32)).alias("text_digest"),
    )
    return sharding.assign_shards(
        document_stats, F.col("text_digest"), F.col("size"), SHARDS
    ).select(
        f"row.{DOC_ID}",
        "row.size",
        "row.text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
