"""From raw documents to the token ids of a training mixture.

The pipeline filters out toxic documents, removes near duplicates, redacts credentials, samples
the sources according to their target weights, and tokenizes the result.

Each stage takes the previous stage's output and the corpus directory. Every stage except the last
preserves its input columns. Null text is treated as an empty string. For the handling of null ids
and duplicate rows, see the operator that each stage calls.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.llm.mixing import DEFAULT_MIXTURE_CONFIG, mix_documents
from marketloom.llm.near_duplicates import drop_near_duplicates
from marketloom.llm.secret_scan import frequent_identifiers, redact_secrets
from marketloom.llm.tables import read_table
from marketloom.llm.tokenization import Tokenizer, encode_verified
from marketloom.llm.toxicity import corpus_toxicity_model, drop_toxic
from marketloom.runtime import new_scratch_path, scratch_scope
from marketloom.session import build_session
from marketloom.sources import files
from marketloom.sources.parquet_files import create_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the corpus labels."""
    return drop_toxic(docs, corpus_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group (80% five-word shingle overlap)."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in all documents and recompute ``n_chars``."""
    redacted_docs = redact_secrets(docs, frequent_identifiers(docs))
    return redacted_docs.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents using the default mixture, returning one row each time one is sampled."""
    return mix_documents(docs, DEFAULT_MIXTURE_CONFIG)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each document's text with token ids and flag whether they decode to the original."""
    return encode_verified(docs, Tokenizer.from_file()).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the corpus documents and return the final stage's output.

    Each stage writes to ``<output_dir>/<stage name>``. ``output_dir`` defaults to a new path in
    the shared scratch directory.
    """
    docs = read_table(spark, sf_dir, "documents")
    base_dir = output_dir or new_scratch_path(spark, "corpus")
    for stage_name, stage in STAGES:
        with scratch_scope():
            docs = create_table(
                stage(spark, docs, sf_dir), files.join(base_dir, stage_name)
            )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus, arguments.output)
