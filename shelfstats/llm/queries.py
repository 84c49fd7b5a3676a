"""Queries that run each operator on a full table and return a flat report per document, chunk, page or vector.

The three that train classifiers hold out a fixed fold of the documents so that their accuracy can be measured.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    floor,
    get,
    lit,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from shelfstats.llm import (
    credentials,
    quality_classifier,
    resampling,
    sharding,
    toxicity,
    whitening,
)
from shelfstats.llm.archives import read_archives, write_archives
from shelfstats.llm.capture_index import capture_histories
from shelfstats.llm.corpus import document_id
from shelfstats.llm.decontamination import flag_contamination
from shelfstats.llm.language import identify_languages, train_language_model
from shelfstats.llm.licenses import scan_licenses
from shelfstats.llm.near_duplicates import near_duplicate_groups
from shelfstats.llm.odd_sketch import SimilarityConfig
from shelfstats.llm.packing import pack
from shelfstats.llm.quality_rules import apply_quality_rules
from shelfstats.llm.tokenizing import tokenize_documents, get_tokenizer_path
from shelfstats.workspace import materialize, new_folder

SEQUENCE_TOKENS = 2_048
TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _in_fold(fold: int, n_folds: int) -> Column:
    return (
        (crc32(col("doc_id").cast("string").cast("binary")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on the ``lang`` labels of two thirds of the corpus."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(1, 3)
    model = train_language_model(docs.filter(~held_out))
    return identify_languages(docs, model).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using four-word shingles and an 80% similarity threshold."""
    return near_duplicate_groups(
        read_table(spark, folder, "documents"), SimilarityConfig(shingle_words=4)
    )


def pieces_with_checksums(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Tokenize documents into chunks for training sequences, each with an ``ids_crc32`` checksum."""
    chunks_df = tokenize_documents(
        docs, get_tokenizer_path(TOKENIZER, tokenizers), SEQUENCE_TOKENS
    )
    return chunks_df.withColumn("ids_crc32", crc32("ids"))


def packed_pieces(
    spark: SparkSession, folder: str, *, tokenizers: str | None = None
) -> DataFrame:
    """Pack document chunks into training sequences and return each chunk's sequence and position."""
    return pack(
        pieces_with_checksums(read_table(spark, folder, "documents"), tokenizers).drop(
            "ids"
        ),
        SEQUENCE_TOKENS,
    )


def document_shards(
    spark: SparkSession, folder: str, *, n_shards: int = 16, output: str | None = None
) -> DataFrame:
    """Assign each document a ``shard`` and a position in it (``slot``). Slot map versions are stored in ``output``."""
    checksum = zeroifnull(crc32(col("text").cast("binary"))).alias("text_crc32")
    docs = read_table(spark, folder, "documents")
    records_df = materialize(
        docs.select(document_id(), sharding.record_size().alias("size"), checksum)
    )
    store = sharding.SlotMapStore(spark, output or new_folder(spark, "slot-map"))
    slot_map = sharding.rebalance_slot_map(
        records_df, store, n_shards, size=col("size"), identity=("doc_id", "text_crc32")
    )
    return sharding.assign_shard_positions(records_df, slot_map).select(
        *records_df.columns,
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        lit(slot_map.version).alias("map_version"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained on two thirds of the positive labels and no negative ones."""
    features = quality_classifier.quality_features(
        read_table(spark, folder, "documents")
    )
    held_out = _in_fold(1, 3)
    trusted_df = read_table(spark, folder, "labels").filter(
        (col("quality") == 1) & ~held_out
    )
    model = quality_classifier.train_quality_model(features, trusted_df)
    return quality_classifier.score_quality(features, model).select(
        "doc_id", held_out, "score", "predicted"
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's word, symbol and repetition counts, and whether it and its host pass the rules."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    results_df = apply_quality_rules(read_table(spark, folder, "documents"))
    return results_df.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "host",
        "host_failure_rate",
        "host_rejected",
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's credentials as full-match spans, with counts and a digest for the three base rules."""
    base_kinds = [rule.name for rule in credentials.BASE_RULES]
    all_kinds = lit([rule.name for rule in credentials.CREDENTIAL_RULES])

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def to_sortable_entry(span: Column) -> Column:
        entry = concat_ws(":", span["kind"], span["match_start"], span["end"])
        return struct(
            span["match_start"],
            array_position(all_kinds, span["kind"]),
            entry.alias("entry"),
        )

    def format_spans(spans: Column | str) -> Column:
        return array_join(sort_array(transform(spans, to_sortable_entry))["entry"], ",")

    return credentials.find_credentials(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(name)).cast("bigint").alias(f"n_{name}")
            for name in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Report the licences that each document mentions by name (base labels) and those whose notices it contains."""
    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        col("n_phrases").alias("n_base"),
        "first_word",
        "last_word",
        array_join("phrase_labels", ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain an exact or near match of a passage in the ``benchmark`` table."""
    return flag_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's toxicity score and toxic spans, using a tagger trained on four fifths of the labels."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(0, 5)
    tagger = toxicity.train_from_labels(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    offsets = transform(
        "spans", lambda span: concat_ws(":", span["start"], span["end"])
    )
    scored_df = toxicity.score_toxicity(docs, tagger)
    return scored_df.select(
        "doc_id",
        held_out,
        "score",
        "predicted",
        array_join(offsets, ",").alias("spans"),
    )


def archived_pages(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Write ``pages`` to archives in ``output``, then read them back with their positions in the capture index."""
    archive_dir = output or new_folder(spark, "archives")
    # The pages table has no fetch timestamp.
    write_archives(
        read_table(spark, folder, "pages"), archive_dir, captured_at=lit(None)
    )
    record_cols = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return capture_histories(read_archives(spark, archive_dir)).select(
        *record_cols, "url_key", "position", "capture_no"
    )


def whitened_embeddings(
    spark: SparkSession, folder: str, *, n_components: int = 4
) -> DataFrame:
    """Floor ``embeddings`` to steps of 1/256 and whiten them using the top components of the distinct vectors."""
    embeddings_df = read_table(spark, folder, "embeddings").filter(
        whitening.is_valid_vector("embedding")
    )
    quantized = transform("embedding", lambda value: floor(256 * value.cast("double")))
    quantized_df = materialize(embeddings_df.select("vec_id", quantized.alias("x")))
    training_vectors = whitening.prepare_training_vectors(quantized_df, "x")
    model = whitening.fit_whitening(training_vectors, n_components)
    projected_df = whitening.whiten(quantized_df, model, "x").withColumn(
        "deviation", whitening.exact_scaled_squared_distance(model, "x")
    )
    return projected_df.select(
        "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(model.count).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        get(lit(model.explained().tolist()).cast("array<double>"), "place").alias(
            "explained"
        ),
        lit(whitening.identity_error(training_vectors, model)).alias("identity_error"),
    )


def importance_draws(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's importance weight against the ``benchmark`` table, with ranks for the sampled 10%."""
    docs = read_table(spark, folder, "documents")
    target = read_table(spark, folder, "benchmark")
    importance = resampling.fit_importance(
        docs, target, resampling.Features(max_words=1, n_buckets=10_000)
    )
    return resampling.sample_documents(
        docs, importance, percent=10, min_words=20, seed=2024
    )
