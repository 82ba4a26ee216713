"""Jobs that run the corpus operators on the full tables in a data directory.

Each job returns a compact report with one row per document, chunk, neighbor or page. When an operator outputs text or
a list of ids, the report contains its checksum instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    flatten,
    length,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from spanloom.llm import (
    bpe,
    extraction,
    jaccard,
    lexical,
    licenses,
    minhash,
    negatives,
    packing,
    quality,
    search,
    substrings,
    toxicity,
    transducer,
)
from spanloom.llm.inputs import (
    BYTE_TOKENIZER,
    EOS_ID,
    WORD_TOKENIZER,
    is_held_out,
    read_table,
    build_toxicity_model,
)
from spanloom.llm.shingles import JACCARD_THRESHOLD
from spanloom.llm.vectors import quantize
from spanloom.llm.vocabulary import tokenizer_path
from spanloom.operators.distribution import spread


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def jaccard_join(
    spark: SparkSession,
    data_dir: str,
    threshold: float = JACCARD_THRESHOLD,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents whose 5-word shingles have an exact Jaccard similarity of at least 0.8.

    ``n_links`` is the number of documents each row matches, including exact duplicates. Disabling ``count_links``
    produces the same clusters but skips comparisons between texts that are already connected.
    """
    return jaccard.jaccard_join(
        _read_texts(spark, data_dir), threshold, count_links=count_links
    )


def best_fit_packing(
    spark: SparkSession,
    data_dir: str,
    capacity: packing.SequenceCapacity = packing.SequenceCapacity(),
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Bin-pack all documents into 1,024-token sequences and report each chunk's position and checksum."""
    tokenizer = tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    chunks = packing.chunk_documents(
        _read_texts(spark, data_dir), tokenizer, EOS_ID, capacity.tokens
    )
    return packing.assign_to_sequences(
        chunks.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids"), capacity
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, max_examples: int = toxicity.MAX_EXAMPLES
) -> DataFrame:
    """Score each document for toxicity and extract its offending sentences. Training excludes held-out labels."""
    scored = toxicity.score_toxicity(
        _read_texts(spark, data_dir),
        build_toxicity_model(spark, data_dir, max_examples),
    )
    predicted = (col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "offending",
    )


def quality_rules(
    spark: SparkSession, data_dir: str, ranges: float = quality.FENCE_IQR_MULTIPLIER
) -> DataFrame:
    """Check each document against the base quality rules and adaptive thresholds for its language and source."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", *quality.GROUP_COLUMNS
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    flagged = quality.add_quality_flags(
        quality.add_text_metrics(docs).drop("text"), ranges=ranges
    )
    return flagged.select("doc_id", *metric_columns, "base_failed", "kept", "outliers")


def substring_dedup(
    spark: SparkSession, data_dir: str, window: int = substrings.WINDOW_WORDS
) -> DataFrame:
    """Remove passages of at least 50 words that appear in an earlier document, and checksum the remaining words."""
    deduplicated = substrings.remove_duplicate_substrings(
        _read_texts(spark, data_dir), window
    )
    normalized_text = trim(regexp_replace("kept_text", r"\s{2,}|[\x09-\x0D]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
        "removed_spans",
    )


def top_k_search(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    query_every: int = 50,
    scale: int = 256,
) -> DataFrame:
    """Find the top 5 neighbors by inner product for each quantized embedding whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "vector", quantize("embedding", scale)
    )
    return search.top_k_search(
        vectors.where(col("vec_id") % query_every == 0), vectors, k
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with the word-level tokenizer, and checksum the token ids and decoded text."""
    encoded = bpe.encode_texts(
        _read_texts(spark, data_dir),
        tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        round_trip=True,
    )
    checksums = sha2("token_ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return encoded.select("doc_id", "n_tokens", *checksums)


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 512,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each document's bytes and byte-level tokens, and flag documents with more than 512 tokens."""
    counts = transducer.count_tokens(
        _read_texts(spark, data_dir), tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    )
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses each document mentions and score their restrictiveness from 0 to 1.

    The ``base`` columns, ``first_word`` and ``last_word`` cover the three core notices: MIT, Apache 2 and CC BY-NC.
    """
    core_mentions = F.filter(
        "mentions", lambda mention: mention["phrase"].isin(*licenses.CORE_NOTICES)
    )
    scanned = licenses.scan_licenses(_read_texts(spark, data_dir)).withColumn(
        "core", core_mentions
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size("core").cast("long").alias("n_base"),
        array_min("core.word").alias("first_word"),
        array_max("core.word").alias("last_word"),
        array_join(sort_array(array_distinct(flatten("core.labels"))), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        col("restriction").alias("score"),
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, ads, comments and markup."""
    pages = spread(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    extracted = extraction.extract_main_text(pages)
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def hard_negatives(
    spark: SparkSession, data_dir: str, anchor_every: int = 100, scale: int = 256
) -> DataFrame:
    """Mine training triplets: 5 positives with 10 hard negatives each, for every anchor id divisible by 100."""
    return negatives.mine_embedding_triplets(
        read_table(spark, data_dir, "embeddings"), anchor_every, scale
    )


def minhash_dedup(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Cluster documents whose 5-word shingles have a similarity of at least 0.85, and flag the first per cluster."""
    return minhash.minhash_groups(_read_texts(spark, data_dir), threshold)


def lexical_search(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Rank the top 20 documents by BM25 for each benchmark item to detect benchmark contamination."""
    return lexical.rank_documents(
        read_table(spark, data_dir, "benchmark"), _read_texts(spark, data_dir), k
    )
