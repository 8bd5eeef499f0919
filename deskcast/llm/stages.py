"""Pipeline stages that turn documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the corpus folder. All but the last
preserve the input columns, including extra columns of any name. Texts are never truncated, nulls in
``lang``, ``source`` and ``n_chars`` do not drop rows, and empty input produces empty output. The
stages share executors, so each one limits the size of the Arrow batches sent to Python.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskcast.llm.corpus import get_tokenizer_path
from deskcast.llm.language import has_letter, train_language_model
from deskcast.llm.learning import is_held_out
from deskcast.llm.packing import pack_pieces
from deskcast.llm.quality import MIN_QUALITY, train_quality_model
from deskcast.llm.simhash import drop_near_duplicates
from deskcast.llm.substrings import remove_repeated_passages
from deskcast.llm.tokens import tokenize_into_pieces
from deskcast.session import limit_arrow_batches, make_temp_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# A text scoring below this threshold is likely in a language the model was not trained on. A text
# split evenly between two known languages still scores above it.
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the corpus languages.

    Rows are classified by text alone, even if the id is null or duplicated. If no document has a
    language label, there is no training data and every text containing a letter is kept.
    """
    limit_arrow_batches(spark)
    model = train_language_model(docs.where(~is_held_out(docs["doc_id"])))
    if not model.languages:
        return docs.where(has_letter(docs["text"]))
    return docs.where(model.predict(spark, docs["text"])["score"] >= MIN_LANGUAGE_SCORE)


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop low-quality documents using a model trained on the folder's ``labels``.

    Rows are scored by text alone, and the threshold is inclusive. Null or empty texts get the mean
    label as their score. If there are no labels, all documents are kept.
    """
    limit_arrow_batches(spark)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(
        ~is_held_out(F.col("doc_id"))
    )
    return docs.where(
        train_quality_model(docs, labels).score(spark, docs["text"]) >= MIN_QUALITY
    )


def keep_first_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (SimHash Hamming distance up to 4).

    Null and blank texts count as duplicates of each other. Duplicate ids are reduced to one row;
    rows with null ids are all kept.
    """
    limit_arrow_batches(spark)
    return drop_near_duplicates(docs, radius=4, shingle_words=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Remove 13-word passages that occur in an earlier document and recompute ``n_chars``.

    All rows are kept, even if their text ends up empty. Null texts become empty. Rows with the same
    id are not deduplicated against each other, and null ids sort last.
    """
    limit_arrow_batches(spark)
    columns = [f"`{name}`" for name in docs.columns]
    # Nest the other columns in a struct so result columns of the same name cannot overwrite them.
    passthrough = F.struct(*(name for name in columns if name != "`text`")).alias(
        "given"
    )
    cleaned = remove_repeated_passages(
        docs.select("doc_id", "text", passthrough), window=13
    )
    result = cleaned.select("given.*", "text").withColumn(
        "n_chars", F.length("text").cast("long")
    )
    return result.select(*columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize documents into pieces and assign each a position in a 2,048-token sequence.

    Every row is packed regardless of its id. A null or empty text yields only the end token.
    """
    limit_arrow_batches(spark)
    pieces = tokenize_into_pieces(docs, get_tokenizer_path("word_bpe_49k.json"), 2048)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("tokens")), 2048)


def run_stages(
    spark: SparkSession,
    stages: Iterable[tuple[str, Stage]],
    docs: DataFrame,
    folder: str,
) -> DataFrame:
    """Run named stages in order, writing each result to shared storage and reading it back."""
    work_dir = make_temp_path(spark, "corpus")
    for stage_number, (name, stage) in enumerate(stages, 1):
        path = f"{work_dir}/{stage_number}-{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
