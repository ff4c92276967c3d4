"""License scanning by diagonal voting, using only built-in Spark functions.

Each word n-gram of a document is hashed and joined to its offsets in the templates. Each match votes for a
*diagonal*: its document position minus its template offset, which is where a copy of the template would start.
Insertions and deletions shift a copy onto neighbouring diagonals, so those are merged. The merged span is then
verified word by word. The texts are read once, and only the votes are shuffled.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreduel.llm import license_texts
from scoreduel.llm.documents import (
    DOC_ID,
    DOC_KEY,
    alphanumeric_words,
    document_key,
    sliding_windows,
)
from scoreduel.operators.frames import create_dataframe
from scoreduel.workspace import scratch_table

NGRAM_WORDS = 3
NOTICE_COVERAGE = 0.75
MAX_SHIFT_WORDS = 8
MAX_BROADCAST_BYTES = 32 << 20

TEMPLATE_SCHEMA = "label string, text string, min_coverage double"

_INDEX_ROW_BYTES = 64


def default_templates(spark: SparkSession) -> DataFrame:
    """Return templates for well-known license names (exact match) and notices (fuzzy match)."""
    names = [
        (*entry, 1.0) for entry in license_texts.BASE_PHRASES + license_texts.NAMES
    ]
    notices = [(*entry, NOTICE_COVERAGE) for entry in license_texts.NOTICES]
    return create_dataframe(spark, names + notices, TEMPLATE_SCHEMA)


def scan_licenses(
    documents: DataFrame,
    templates: DataFrame | None = None,
    ngram_words: int = NGRAM_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``matches`` (``first_word``, ``last_word``, ``label``, ``coverage``) per row.

    A match contains at least ``min_coverage`` of a template's words, in order. A value of 1 or null requires every
    word, with no gaps. Word indices are 0-based. Matches may overlap and are sorted by ``first_word``.

    Null and empty texts have no words or matches, and long texts are never truncated. Each row gets the result for
    its own text, even if its id is null or duplicated. Templates with no label or no words match nothing, and
    duplicate templates count once. Empty input yields empty output, and other columns are ignored.
    """
    templates = (
        default_templates(documents.sparkSession) if templates is None else templates
    )
    index = _build_template_index(templates, ngram_words)
    estimated_size = F.sum(
        F.octet_length("wording") + F.octet_length("template.label") + _INDEX_ROW_BYTES
    )
    widths, index_bytes = index.select(F.collect_set("width"), estimated_size).first()
    index = F.broadcast(index) if (index_bytes or 0) <= MAX_BROADCAST_BYTES else index

    joined = _extract_ngrams(documents, sorted(widths) or [ngram_words]).join(
        index, "hash", "left"
    )
    ngram_text = F.array_join(F.slice(F.array("near.*"), 1, F.col("width")), " ")
    vote = F.struct(
        "position", "offset", (ngram_text == F.col("wording")).alias("exact")
    ).alias("vote")
    votes = joined.filter("template IS NOT NULL OR hash IS NULL").select(
        DOC_KEY, "n_words", "template", vote
    )
    votes = scratch_table(votes, "license-votes")

    matches = _verify_candidates(_merge_diagonals(votes.filter("template IS NOT NULL")))
    matches_by_doc = matches.groupBy(DOC_KEY).agg(
        F.sort_array(F.collect_list("match")).alias("matches")
    )
    results = (
        votes.filter("template IS NULL")
        .select(DOC_KEY, "n_words")
        .join(matches_by_doc, DOC_KEY, "left")
    )
    return results.select(
        F.col(DOC_KEY)[DOC_ID].alias(DOC_ID),
        "n_words",
        F.coalesce("matches", F.array()).alias("matches"),
    )


def _build_template_index(templates: DataFrame, ngram_words: int) -> DataFrame:
    """Index template n-grams with their ``offset``. A template under n words yields one n-gram of its own ``width``."""
    min_coverage = F.coalesce(F.col("min_coverage").cast("double"), F.lit(1.0)).alias(
        "min_coverage"
    )
    tokenised = templates.select(
        "label", min_coverage, alphanumeric_words().alias("words")
    )
    length = F.size("words")
    width = F.least(length, F.lit(ngram_words)).alias("width")
    template = F.struct(
        "label",
        "min_coverage",
        length.alias("length"),
        width,
        F.xxhash64("words").alias("id"),
    )
    starts = F.explode(F.sequence(F.lit(0), length - width))
    ngrams = tokenised.filter(F.col("label").isNotNull() & (length > 0)).select(
        "words", template.alias("template"), width, starts.alias("offset")
    )
    words = F.slice("words", F.col("offset") + 1, F.col("width"))
    return ngrams.select(
        F.xxhash64(words).alias("hash"),
        "template",
        "width",
        "offset",
        F.array_join(words, " ").alias("wording"),
    )


def _extract_ngrams(documents: DataFrame, widths: list[int]) -> DataFrame:
    """Return the n-gram ``hash`` and words (``near``) per position and width, plus a null-hash sentinel per row."""
    tokenised = documents.select(document_key(), alphanumeric_words().alias("words"))
    with_counts = tokenised.withColumn("n_words", F.size("words").cast("bigint"))
    # Append a null sentinel so that documents with no matches still carry their word count.
    padded = with_counts.withColumn(
        "words", F.array_append("words", F.lit(None).cast("string"))
    )
    windows = padded.select(
        DOC_KEY,
        "n_words",
        F.posexplode(sliding_windows("words", max(widths))).alias("position", "near"),
    )
    hashes = F.array(
        *(
            F.xxhash64(*(F.col("near")[str(i)] for i in range(width)))
            for width in widths
        )
    )
    n_valid_widths = sum(
        (F.col("position") + width <= F.col("n_words")).cast("int") for width in widths
    )
    valid_hashes = F.when(
        F.col("position") < F.col("n_words"), F.slice(hashes, 1, n_valid_widths)
    ).otherwise(F.array(F.lit(None)))
    return windows.withColumn("hash", F.explode(valid_hashes))


def _merge_diagonals(votes: DataFrame) -> DataFrame:
    """Merge nearby diagonals into candidate spans with votes sorted by position. Exact-match templates never merge."""
    diagonal = (F.col("vote.position") - F.col("vote.offset")).alias("diagonal")
    by_diagonal = votes.repartition(DOC_KEY).groupBy(DOC_KEY, "template", diagonal)
    diagonals = by_diagonal.agg(F.collect_set("vote").alias("votes"))
    max_missing_words = F.floor(
        F.col("template.length") * (1 - F.col("template.min_coverage"))
    )
    window_spec = Window.partitionBy(DOC_KEY, "template").orderBy("diagonal")
    is_new_band = F.col("diagonal") - F.lag("diagonal").over(window_spec) > F.least(
        max_missing_words, F.lit(MAX_SHIFT_WORDS)
    )
    banded = diagonals.withColumn("apart", is_new_band).withColumn(
        "band", F.count_if("apart").over(window_spec)
    )
    all_votes = F.sort_array(F.flatten(F.collect_list("votes")))
    return banded.groupBy(DOC_KEY, "template", "band").agg(all_votes.alias("votes"))


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Keep spans that meet ``min_coverage``, counting exact n-gram matches that advance in document and template."""
    width = F.col("template.width")

    def build_state(position: Column, offset: Column, covered: Column) -> Column:
        return F.struct(
            position.alias("position"), offset.alias("offset"), covered.alias("covered")
        )

    def accumulate_coverage(acc: Column, vote: Column) -> Column:
        n_new_words = F.least(
            vote["position"] - acc["position"], vote["offset"] - acc["offset"], width
        )
        next_state = build_state(
            vote["position"], vote["offset"], acc["covered"] + n_new_words
        )
        return F.when(n_new_words > 0, next_state).otherwise(acc)

    exact_votes = candidates.withColumn(
        "votes", F.filter("votes", lambda vote: vote["exact"])
    )
    scored = exact_votes.withColumn(
        "end",
        F.aggregate(
            "votes", build_state(-width, -width, F.lit(0)), accumulate_coverage
        ),
    )
    coverage = F.col("end.covered") / F.col("template.length")
    match = F.struct(
        F.get("votes", 0)["position"].cast("bigint").alias("first_word"),
        (F.col("end.position") + width - 1).cast("bigint").alias("last_word"),
        F.col("template.label").alias("label"),
        coverage.alias("coverage"),
    )
    meets_threshold = (coverage > 0) & (coverage >= F.col("template.min_coverage"))
    return scored.filter(meets_threshold).select(DOC_KEY, match.alias("match"))
