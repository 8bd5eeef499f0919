"""Predefined reports that each run one operator on a corpus folder with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskcast.llm import bpe
from deskcast.llm.corpus import read_corpus_table, get_tokenizer_path
from deskcast.llm.extraction import extract_main_text
from deskcast.llm.language import train_language_model
from deskcast.llm.learning import is_held_out
from deskcast.llm.licenses import scan_licenses
from deskcast.llm.packing import pack_pieces
from deskcast.llm.quality import MIN_QUALITY, train_quality_model
from deskcast.llm.rules import apply_quality_rules
from deskcast.llm.simhash import find_near_duplicate_groups
from deskcast.llm.substrings import remove_repeated_passages
from deskcast.llm.texts import WHITESPACE_PATTERN
from deskcast.llm.tokens import ids_sha256, tokenize_into_pieces
from deskcast.llm.vectors import find_near_duplicate_vectors


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents and report word counts and text hashes."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, folder, "documents"), window=13
    )
    normalized_text = F.trim(F.regexp_replace("text", WHITESPACE_PATTERN, " "))
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licenses that each document declares or reproduces."""
    return scan_licenses(read_corpus_table(spark, folder, "documents"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate embeddings within each label, linked by cosine similarity >= 0.98."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return find_near_duplicate_vectors(vectors, min_cosine=0.98, group_col="label")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = is_held_out(F.col("doc_id"))
    prediction = train_language_model(docs.where(~held_out)).predict(
        spark, F.col("text")
    )
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    ).select(
        "doc_id", "held_out", F.col("guess.language").alias("lang_pred"), "guess.score"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page and report its length in code points."""
    texts = extract_main_text(read_corpus_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's quality, holding out 20% of the documents' labels from training."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = is_held_out(F.col("doc_id"))
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    score = train_quality_model(docs, labels).score(spark, F.col("text"))
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash of 4-word shingles and its group at Hamming radius 4."""
    docs = read_corpus_table(spark, folder, "documents")
    groups = find_near_duplicate_groups(docs, radius=4, shingle_words=4)
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's statistics and quality rule results for its language and source."""
    results = apply_quality_rules(read_corpus_table(spark, folder, "documents"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return results.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def packed_pieces(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position."""
    docs = read_corpus_table(spark, folder, "documents")
    pieces = tokenize_into_pieces(
        docs, get_tokenizer_path("word_bpe_49k.json", tokenizers), 2048
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens"), 2048
    )


def token_round_trip(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Report each document's byte-level BPE token count and hashes of its ids and decoded bytes."""
    vocabulary = bpe.Vocabulary.from_file(
        get_tokenizer_path("byte_bpe_50k.tiktoken", tokenizers)
    )
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    return bpe.decode(bpe.encode(docs, vocabulary), vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        ids_sha256(F.col("token_ids")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
