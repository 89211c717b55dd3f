"""Corpus jobs. Each applies one operator to a full table in the input directory and returns per-row results.

Large outputs, such as token ids or rewritten texts, are reported as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.llm import quality_ranker
from reelwise.llm.alignment import align_corpus
from reelwise.llm.bpe import ID_TYPE, ByteBpe
from reelwise.llm.decontamination import find_contamination
from reelwise.llm.inputs import (
    PACKING_TOKENIZER,
    SENTENCEPIECE_MODEL,
    RANK_FILE,
    read_documents,
    resolve_tokenizer_path,
)
from reelwise.llm.jaccard_join import jaccard_components
from reelwise.llm.language_id import LanguageModel
from reelwise.llm.line_dedup import drop_repeated_lines
from reelwise.llm.packing import pack_sequences
from reelwise.llm.periodic_runs import summarise_runs
from reelwise.llm.pii import PiiTagger
from reelwise.llm.pii_examples import generate_examples
from reelwise.llm.pii_patterns import PATTERNS
from reelwise.llm.quality_ranker import BradleyTerry, StrengthDistribution
from reelwise.llm.quality_rules import evaluate_quality
from reelwise.llm.spaced_tokenizers import (
    load_byte_level_tokenizer,
    load_sentencepiece_tokenizer,
)
from reelwise.llm.token_groups import Aligner
from reelwise.llm.tokenizer_files import load_tokenizer
from reelwise.llm.top_k import is_finite_vector, top_k_inner_products
from reelwise.llm.warc import read_archive, write_archive
from reelwise.runtime import resolve_output_folder, repartition_if_small
from reelwise.sources.tables import read_table


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base rule and its group's thresholds."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = evaluate_quality(read_documents(spark, input_dir))
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", "broken_rules"
    )


def bpe_round_trip(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and the SHA-256 of the ids and of the decoded bytes."""
    tokenizer = ByteBpe.from_rank_file(resolve_tokenizer_path(RANK_FILE, tokenizer_dir))
    round_tripped = read_documents(spark, input_dir).select(
        "doc_id", tokenizer.round_trip("text").alias("coded")
    )
    return round_tripped.select(
        "doc_id",
        (F.octet_length("coded.ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def warc_round_trip(
    spark: SparkSession, input_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC, storing large duplicate payloads as revisit records, and read back the record metadata."""
    output_dir = resolve_output_folder(spark, archive_dir)
    write_archive(
        repartition_if_small(read_table(spark, input_dir, "pages")), output_dir
    )
    records = read_archive(spark, output_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def nearest_embeddings(
    spark: SparkSession, input_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the `k` nearest neighbours by inner product for each embedding whose id is a multiple of `query_every`.

    Components are first scaled by 256 and floored, so scores are integers and ties are exact.
    """
    embeddings = read_table(spark, input_dir, "embeddings").filter(
        is_finite_vector(F.col("embedding"))
    )
    quantized = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    vectors = embeddings.select("vec_id", quantized.alias("embedding"))
    neighbours = top_k_inner_products(
        vectors.filter(F.col("vec_id") % query_every == 0), vectors, k
    )
    return neighbours.withColumnRenamed("candidate_id", "vec_id")


def near_duplicate_components(
    spark: SparkSession, input_dir: str, count_links: bool = False
) -> DataFrame:
    """Return each document's 5-word shingle count and its near-duplicate component.

    `count_links` adds the number of direct links, which takes quadratic time in a component whose texts are all distinct.
    """
    return jaccard_components(
        read_table(spark, input_dir, "documents"), count_links=count_links
    ).drop("n_rows")


def personal_data_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's pattern match counts by kind, the SHA-256 of those matches, and all PII spans as kind:start:end."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(matches, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    tagger = PiiTagger.fit(generate_examples(spark))
    tagged = read_documents(spark, input_dir).select(
        "doc_id", tagger.spans("text").alias("found")
    )
    matches = F.filter("found", lambda span: span["by_pattern"])
    digest = F.sha2(format_spans(matches), 256).alias("base_sha256")
    return tagged.select(
        "doc_id",
        *map(count_matches, PATTERNS),
        digest,
        format_spans(F.col("found")).alias("spans"),
    )


def repeated_line_removal(spark: SparkSession, input_dir: str) -> DataFrame:
    """Drop lines shared by three or more documents from all but the newest. Return line counts and the remaining text's SHA-256."""
    deduplicated = drop_repeated_lines(
        read_documents(spark, input_dir), "lines", keeper="largest"
    )
    digest = F.sha2(F.coalesce("lines.text", F.lit("")), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "lines.n_lines", "lines.n_dropped", digest)


def language_predictions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train a language identifier on three quarters of the documents, then label every document and its spans."""
    docs = read_documents(spark, input_dir)
    held_out = _in_fold(4, 2)
    model = LanguageModel.fit(docs.filter(~held_out))
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), model.predict("text").alias("found")
    )
    return predictions.select(
        "doc_id",
        "held_out",
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        "found.spans",
    )


def packed_pieces(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 1,024-token sequences, and return each piece's position and the CRC-32 of its token ids."""
    tokenize = load_tokenizer(resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir))
    sequences = pack_sequences(read_documents(spark, input_dir), tokenize)
    pieces = sequences.select("sequence_id", "ids", F.inline("boundaries"))
    token_ids = F.substring(
        "ids",
        F.col("offset") * ID_TYPE.itemsize + 1,
        F.col("length") * ID_TYPE.itemsize,
    )
    checksum = F.crc32(token_ids).alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def quality_scores(
    spark: SparkSession, input_dir: str, min_score: float = 0.3
) -> DataFrame:
    """Score all documents with a pairwise ranker trained on four fifths of the quality labels, and flag the high-quality ones.

    The cutoff is the corpus quantile that best separates the training labels, and is calibrated to a score of `min_score`.
    """
    held_out = _in_fold(5, 0)
    labels = (
        read_table(spark, input_dir, "labels")
        .filter(~held_out)
        .select("doc_id", F.col("quality").alias("label"))
    )
    features = quality_ranker.extract_document_features(
        read_documents(spark, input_dir)
    )
    model = BradleyTerry.fit(features, quality_ranker.build_preference_pairs(labels))
    strengths = features.select("doc_id", model.strength().alias("strength"))

    distribution = StrengthDistribution.of(strengths)
    by_label = (
        strengths.join(labels.filter(F.col("label") == label), "doc_id", "left_semi")
        for label in (1, 0)
    )
    cutoff = distribution.cutoff(
        distribution.separating_share(*map(StrengthDistribution.of, by_label))
    )
    score = quality_ranker.quality_score(F.col("strength"), cutoff, min_score)
    predicted = (score >= min_score).cast("int")
    return strengths.select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        predicted.alias("predicted"),
    )


def periodic_run_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's number of periodic word runs, its most repeated run, and the SHA-256 of the remaining text."""
    return summarise_runs(read_documents(spark, input_dir))


def benchmark_contamination(
    spark: SparkSession, input_dir: str, window: int = 10
) -> DataFrame:
    """Count each document's words that overlap a `benchmark` passage, and return the count and SHA-256 of the matched item ids."""
    contamination = find_contamination(
        read_documents(spark, input_dir),
        read_table(spark, input_dir, "benchmark"),
        window,
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def tokenizer_alignment(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level tokens with its SentencePiece tokens, and measure how typical its alignment links are."""

    def hash_groups(groups: Column) -> Column:
        return F.when(groups == "", "").otherwise(F.sha2(groups, 256))

    aligner = Aligner(
        load_byte_level_tokenizer(
            resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
        ),
        load_sentencepiece_tokenizer(
            resolve_tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_dir)
        ),
    )
    aligned = align_corpus(
        read_table(spark, input_dir, "documents"), aligner, keep_of_groups=hash_groups
    )
    return aligned.documents.withColumnRenamed("groups", "groups_sha256")


def _in_fold(n_folds: int, fold: int) -> Column:
    """Return whether a document belongs to the given fold. A null doc_id belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
