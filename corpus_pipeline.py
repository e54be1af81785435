"""Training corpus pipeline: language ID, toxicity filtering, near-duplicate removal, mixing and tokenization.

Each stage takes the session, the previous stage's documents and the dataset directory. All but the last preserve
the input columns, regardless of their names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, row_number, xxhash64

from benefitmart.llm.language_id import identify_languages, train_text_model
from benefitmart.llm.mixing import count_words, mix_sources
from benefitmart.llm.piece_encoding import encode_pieces
from benefitmart.llm.queries import TRAINING_MIXTURE, classify_domain, training_labels
from benefitmart.llm.simhash import drop_near_duplicates
from benefitmart.llm.toxicity import score_toxicity, train_toxicity_model
from benefitmart.sources.datasets import Datasets
from benefitmart.workspace import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language is undetermined or low-confidence, including null texts and those with no letters.

    The model is trained on the ``lang`` labels. A document can pass without its own ``lang`` or ``source``, but if no
    document has a ``lang``, the model knows no languages and all documents are dropped.
    """
    identified = identify_languages(
        _alias_passthrough_columns(docs, "text", "source"),
        train_text_model(docs),
        host=col("source"),
    )
    return _restore_original_columns(identified.filter("kept"), docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the dataset's labels and drop documents scored toxic after deobfuscation. Null texts count as empty."""
    model = train_toxicity_model(docs, training_labels(spark, sf_dir))
    return _restore_original_columns(
        score_toxicity(_alias_passthrough_columns(docs, "text"), model).filter(
            "predicted = 0"
        ),
        docs,
    )


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest id. Rows with a null id are all kept."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample by the training mixture, upsampling scarce sources up to 2x and excluding documents with no words."""
    text = col("text")
    levels = [classify_domain(text), col("lang"), col("source")]
    aliased = _alias_passthrough_columns(docs, "doc_id", "text", "lang", "source")
    return _restore_original_columns(
        mix_sources(aliased, TRAINING_MIXTURE, levels, count_words(text)), docs
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return its id, language, source, ``piece_ids`` and ``n_pieces``. Null text gives null ids.

    Copies of a repeated document are numbered from 0 in ``use``, and each is segmented independently.
    """
    copy_index = (
        row_number().over(
            Window.partitionBy("doc_id", xxhash64("text")).orderBy("lang", "source")
        )
        - 1
    )
    numbered = docs.select("doc_id", "text", "lang", "source", copy_index.alias("use"))
    return encode_pieces(numbered, key=("doc_id", "use")).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_duplicates),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` dataset, materializing each stage's output in the shared folder."""
    docs = Datasets(spark, sf_dir).read("documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _alias_passthrough_columns(docs: DataFrame, *required: str) -> DataFrame:
    """Alias all but the required columns so that an operator's output columns cannot overwrite them."""
    return docs.toDF(
        *(
            name if name in required else f"carried_{index}"
            for index, name in enumerate(docs.columns)
        )
    )


def _restore_original_columns(result: DataFrame, docs: DataFrame) -> DataFrame:
    """Select the columns of ``docs`` from an operator's result, undoing :func:`_alias_passthrough_columns`."""
    return result.select(result.columns[: len(docs.columns)]).toDF(*docs.columns)
