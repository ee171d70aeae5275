"""Queries that run each operator on the full tables of a source directory, with production settings.

The directory contains ``documents``, ``labels``, ``pages``, ``embeddings`` and ``benchmark`` as ``<name>.parquet``.
Tokenizer files are loaded from ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable.
"""

import os
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import bpe, line_quality, packing, toxicity
from tallyhouse.llm.clustering import cluster_vectors
from tallyhouse.llm.embedding_dedup import group_similar_embeddings
from tallyhouse.llm.importance import sample_by_importance
from tallyhouse.llm.language_model import score_corpus
from tallyhouse.llm.license_texts import BASE_PHRASES
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.page_archive import archive_pages, read_archived_pages
from tallyhouse.llm.quality_rules import evaluate_documents
from tallyhouse.llm.secret_scan import SECRET_PATTERNS, LEAK_VERDICTS, scan_secrets
from tallyhouse.llm.simhash import group_by_simhash
from tallyhouse.operators.joins import lookup
from tallyhouse.settings import BUSINESS_DATE
from tallyhouse.sources.files import list_names, create_temp_dir

SEQUENCE_TOKENS = 4_096
END_OF_DOCUMENT_ID = 2
MIN_QUALITY = 0.7
MIN_TOXICITY = 0.5
TOXICITY_CLUSTERS = 4
MIN_COSINE = 0.93
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4


def bpe_round_trip(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of its token ids and of the decoded text."""
    vocabulary = bpe.Vocabulary.from_file(
        _get_tokenizer_path(tokenizer_dir, "byte_bpe_50k.json")
    )
    return bpe.round_trip(
        _read_table(spark, source_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _hash_array("ids").alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def packed_documents(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences, returning each chunk's position and a checksum of its token ids."""
    return build_packing_manifest(
        _read_table(spark, source_dir, "documents"), tokenizer_dir
    )


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score and flag toxic documents using a classifier chain trained on four fifths of the labels.

    The labels have no categories, so these are derived by clustering the toxic documents. Each category gets a
    probability, and ``kind`` holds the keywords of a toxic document's most likely category. If there are no toxic
    training examples, no document is flagged.
    """
    docs = _read_table(spark, source_dir, "documents")
    labels = _read_table(spark, source_dir, "labels")
    chain = toxicity.fit_chain(
        docs, labels.where(~_is_held_out(folds=5)), ["toxic"], kinds=TOXICITY_CLUSTERS
    )
    categories = {
        f"p_{link.category}": ", ".join(link.keywords) or None
        for link in chain.links[:-1]
    }
    keywords = F.lit(list(categories.values())).cast("array<string>")
    top_category = F.get(
        keywords,
        F.array_position(F.array(*categories), F.greatest(*categories)).cast("int") - 1,
    )
    score = F.coalesce("p_toxic", F.lit(0.0))
    return toxicity.score_toxicity(docs, chain).select(
        "doc_id",
        score.alias("score"),
        (score >= MIN_TOXICITY).alias("toxic"),
        *categories,
        F.when(score >= MIN_TOXICITY, top_category).alias("kind"),
    )


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the licenses that each document names or quotes, and the word positions of base phrase matches."""
    scanned = scan_licenses(_read_table(spark, source_dir, "documents"))
    return scanned.withColumn(
        "base", F.filter("spans", lambda span: span.phrase.isin(*BASE_PHRASES))
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        _concat_labels("base.label").alias("base_labels"),
        _concat_labels("spans.label").alias("labels"),
        F.coalesce(F.array_max("spans.coverage"), F.lit(0.0)).alias("score"),
    )


def document_likelihood(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each document's log probability under a trigram model trained on six sevenths of the corpus."""
    return score_corpus(
        _read_table(spark, source_dir, "documents"), training=~_is_held_out(folds=7)
    ).scores.select(
        "doc_id",
        (~F.col("training")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's quality using a line-level model trained on three quarters of the labels."""
    scores = line_quality.score_quality(
        _read_table(spark, source_dir, "documents"),
        fit_quality_model(spark, source_dir),
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scores.select(
        "doc_id",
        _is_held_out(folds=4).alias("held_out"),
        "score",
        predicted,
        "n_lines",
        "n_bad_lines",
    )


def page_archive_round_trip(
    spark: SparkSession,
    source_dir: str,
    archive_dir: str | None = None,
    captured_on: date = BUSINESS_DATE,
) -> DataFrame:
    """Archive all pages as WARC in an empty directory (temporary by default), and list the archived records."""
    archive_dir = archive_dir or create_temp_dir(spark, "archive")
    if list_names(spark, archive_dir):
        raise FileExistsError(
            f"{archive_dir} isn't empty, and archiving there again would repeat every page"
        )
    archive_pages(
        _read_table(spark, source_dir, "pages"),
        archive_dir,
        datetime.combine(captured_on, time()),
    )
    return read_archived_pages(spark, archive_dir)


def embedding_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each embedding's links and near-duplicate group within its label, and the recall on audited links."""
    groups = group_similar_embeddings(
        _read_table(spark, source_dir, "embeddings"), MIN_COSINE
    )
    recall = F.lit(groups.recall.lowest)
    n_links = F.lit(groups.recall.true_links).cast("long")
    return groups.rows.withColumns({"audited_recall": recall, "audited_links": n_links})


def simhash_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = group_by_simhash(
        _read_table(spark, source_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's statistics, and flag base rule failures and outliers by language and source."""
    return evaluate_documents(_read_table(spark, source_dir, "documents")).drop(
        "n_capitals", "n_lines"
    )


def benchmark_like_draw(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's importance weight relative to the benchmark, and its rank if it is in the 10% sample."""
    weighted = sample_by_importance(
        _read_table(spark, source_dir, "documents"),
        _read_table(spark, source_dir, "benchmark"),
    )
    return weighted.select("doc_id", "n_features", "weight", "score", "rank")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Locate credentials in each document, and distinguish likely leaks from example values.

    Each document is treated as a repository, and its source as the owner. Spans of a base kind cover the whole match,
    so an assignment starts at its keyword. Spans of any other kind cover only the value.
    """
    scanned = scan_secrets(
        _read_table(spark, source_dir, "documents"), repository="doc_id", owner="source"
    )
    base_kinds = [pattern.name for pattern in SECRET_PATTERNS if pattern.always]

    def to_sortable_span(span: Column) -> Column:
        start = (
            F.when(span.kind.isin(*base_kinds), span.prefix_start)
            .otherwise(span.start)
            .alias("start")
        )
        kind_order = F.array_position(
            F.lit([pattern.name for pattern in SECRET_PATTERNS]), span.kind
        ).alias("kind_order")
        return F.struct(
            start,
            kind_order,
            *(span[field].alias(field) for field in ("kind", "end", "verdict")),
        )

    def filter_spans(field: str, *values: str) -> Column:
        return F.filter("spans", lambda span: span[field].isin(*values))

    return scanned.withColumn(
        "spans", F.sort_array(F.transform("spans", to_sortable_span))
    ).select(
        "doc_id",
        *(
            F.size(filter_spans("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(_format_spans(filter_spans("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("spans")).alias("spans"),
        _format_spans(filter_spans("verdict", *LEAK_VERDICTS)).alias("leaked_spans"),
        _format_spans(filter_spans("verdict", "example")).alias("example_spans"),
    )


def embedding_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each embedding to one of eight clusters, with its distance, the inertias, and a centroid digest."""
    result = cluster_vectors(
        _read_table(spark, source_dir, "embeddings"),
        n_clusters=8,
        dimensions=64,
        rounds=10,
        seed=3,
    )
    clusters = result.clusters.select(
        "cluster",
        "cluster_inertia",
        F.lit(result.inertia).cast("long").alias("inertia"),
        _hash_array("centroid").alias("centroid_sha256"),
    )
    return lookup(result.assignments, clusters, ["cluster"])


def fit_quality_model(spark: SparkSession, source_dir: str) -> line_quality.LineModel:
    """Fit the line-level quality model on the labelled documents, excluding the held-out quarter."""
    labels = _read_table(spark, source_dir, "labels").where(~_is_held_out(folds=4))
    return line_quality.fit_line_model(
        _read_table(spark, source_dir, "documents"), labels
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packed chunks of ``docs``, with an ``ids_crc32`` checksum in place of their token ids."""
    tokenizer_path = _get_tokenizer_path(tokenizer_dir, "word_bpe_49k.json")
    chunks = packing.tokenize_and_chunk(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID, by_word=True
    )
    checksummed = chunks.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.pack_chunks(checksummed, SEQUENCE_TOKENS)


def _read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _get_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _is_held_out(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds == 2


def _concat_labels(labels_col: str) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels_col)), ",")


def _hash_array(array_col: str) -> Column:
    return F.sha2(F.array_join(F.col(array_col).cast("array<string>"), ","), 256)


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )
