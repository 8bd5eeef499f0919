"""Licence detection by the Dice coefficient of word bigrams, using only Spark SQL functions.

A licence is usually a small part of a document, so three kinds of passage are compared with the
templates: the full text, each sentence or line, and each run of licence-like sentences.
Two sets of ``n`` and ``t`` bigrams can reach a coefficient ``d`` only if ``t`` is between
``n * d / (2 - d)`` and ``n * (2 - d) / d``, so only templates in that size range are compared.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskcast.llm.license_texts import STANDARD_TEMPLATES, LicenseTemplate

# Limits the broadcast size. The full SPDX licence list is about a third of this.
MAX_TEMPLATE_CHARS = 16_000_000

# Marks a sentence boundary in normalised text.
_SENTENCE_DELIMITER = "."
# Templates are joined on logarithmic size buckets with this base.
_SIZE_BUCKET_BASE = 1.25
_EPSILON = 1e-9


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = STANDARD_TEMPLATES,
    min_dice: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per id: the best ``license``, its ``family`` and ``dice``, and all ``licenses``.

    Matching ignores case, punctuation, line breaks and licence/license spelling. Each passage
    matches its highest-scoring template at or above ``min_dice``; ties go to the longer template,
    then to the name that sorts first. Unmatched documents, including null or empty ones, get nulls
    and an empty list. Rows with the same id, including null, are treated as one document. Other
    columns are ignored, and empty input returns an empty result.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("The least coefficient lies above 0 and at most at 1.")
    min_ratio = min_dice / (2 - min_dice) - _EPSILON
    templates_df = _build_template_table(docs.sparkSession, templates)
    vocabulary = [
        row[0] for row in templates_df.select(F.explode("wanted")).distinct().collect()
    ]

    def in_vocabulary(bigram: Column) -> Column:
        return bigram.isin(vocabulary)

    sentences = _tokenize_sentences(F.coalesce(docs[text_col], F.lit("")))
    passages_df = docs.select(
        docs[id_col].alias("id"),
        F.inline_outer(_find_candidate_passages(sentences, in_vocabulary, min_ratio)),
    )
    passage_size = F.col("size")
    template_size = F.size("wanted")
    size_buckets = F.sequence(
        _size_bucket(template_size * min_ratio), _size_bucket(template_size / min_ratio)
    )
    bucketed_templates_df = F.broadcast(
        templates_df.withColumn("size_class", F.explode(size_buckets))
    )
    is_candidate = (
        (_size_bucket(passage_size) == F.col("size_class"))
        & (F.size("shared") >= min_ratio * template_size)
        & (template_size >= min_ratio * passage_size)
    )

    dice = (
        2
        * F.size(F.array_intersect("shared", "wanted"))
        / (passage_size + template_size)
    )
    is_match = (dice >= min_dice) & (F.size(F.array_except("required", "words")) == 0)
    match = F.struct(
        (-dice).alias("distance"),
        (-template_size).alias("shortness"),
        "license",
        "family",
    )
    best_matches_df = (
        passages_df.join(bucketed_templates_df, is_candidate, "left")
        .groupBy("id", F.xxhash64("words"))
        .agg(F.min(F.when(is_match, match)).alias("match"))
        .groupBy("id")
        .agg(
            F.min("match").alias("match"),
            F.collect_set("match.license").alias("licenses"),
        )
    )
    return best_matches_df.select(
        F.col("id").alias(id_col),
        "match.license",
        "match.family",
        (-F.col("match.distance")).alias("dice"),
        F.sort_array("licenses").alias("licenses"),
    )


def _tokenize_sentences(text: Column) -> Column:
    """Split text into sentences and lines, each as an array of lower-case words."""
    normalized = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    sentences = F.split(normalized, r"[.!?]\s|\n")
    return F.transform(
        sentences, lambda s: F.regexp_extract_all(s, F.lit(r"[\p{L}\p{N}]+"), 0)
    )


def _hash_bigrams(words: Column) -> Column:
    """Hash each pair of adjacent words, keeping duplicates."""
    next_words = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0)))
    return F.transform(
        next_words, lambda word, index: F.xxhash64(F.get(words, index), word)
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def _find_candidate_passages(
    sentences: Column, in_vocabulary: Callable[[Column], Column], min_ratio: float
) -> Column:
    """Return passages with at least ``min_ratio`` of their distinct bigrams in the vocabulary."""

    def is_license_like(words: Column) -> Column:
        return (
            2 * F.size(F.filter(_hash_bigrams(words), in_vocabulary))
            >= F.size(words) - 2
        )

    def build_passage_struct(words: Column) -> Column:
        return _evaluate_once(
            F.array_distinct(_hash_bigrams(words)),
            lambda bigrams: F.struct(
                words.alias("words"),
                F.size(bigrams).alias("size"),
                F.filter(bigrams, in_vocabulary).alias("shared"),
            ),
        )

    def get_sentences_and_runs(masked: Column) -> Column:
        lines = F.transform(
            masked,
            lambda w: F.coalesce(F.array_join(w, " "), F.lit(_SENTENCE_DELIMITER)),
        )
        runs = F.split(
            F.array_join(F.array_remove(lines, ""), " "),
            rf" ?(\{_SENTENCE_DELIMITER} ?)++",
        )
        return F.concat(
            F.array_compact(masked), F.transform(runs, lambda run: F.split(run, " "))
        )

    def generate_passages(tokenized: Column) -> Column:
        masked = F.transform(
            tokenized, lambda words: F.when(is_license_like(words), words)
        )
        return F.array_append(
            _evaluate_once(masked, get_sentences_and_runs), F.flatten(tokenized)
        )

    candidates = F.filter(
        _evaluate_once(sentences, generate_passages), lambda words: F.size(words) > 1
    )
    passages = F.transform(candidates, build_passage_struct)
    return F.filter(
        passages,
        lambda passage: F.size(passage["shared"]) >= min_ratio * passage["size"],
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Build a table of ``license``, ``family``, ``required`` words and bigram hashes (``wanted``)."""
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"The templates hold more than {MAX_TEMPLATE_CHARS} characters."
        )
    fields = ", ".join(f"{name}: string" for name in LicenseTemplate._fields)
    templates_json = F.lit(json.dumps([template._asdict() for template in templates]))
    templates_df = spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(templates_json, f"array<struct<{fields}>>"))
    )
    bigrams = _evaluate_once(
        F.flatten(_tokenize_sentences(F.col("text"))), _hash_bigrams
    )
    return templates_df.select(
        "license",
        "family",
        F.flatten(_tokenize_sentences(F.col("required"))).alias("required"),
        F.array_distinct(bigrams).alias("wanted"),
    ).where(F.size("wanted") > 0)


def _size_bucket(size: Column) -> Column:
    return F.floor(F.log(_SIZE_BUCKET_BASE, size))
