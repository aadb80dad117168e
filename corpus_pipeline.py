"""From raw documents to training tokens, in five stages.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage.
`sf_dir` is the data directory containing `documents.parquet` and `labels.parquet`. All stages but
the last preserve their input columns, including any extra ones. Null text is treated as empty, and
empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlight.llm.bpe import encode_documents
from cartlight.llm.corpus import read_documents, read_labels
from cartlight.llm.mixing import build_mixed_stream, with_stored_positions
from cartlight.llm.secret_examples import bootstrap_findings
from cartlight.llm.secret_scan import fit_scanner, redact_secrets
from cartlight.llm.simhash import drop_near_duplicates
from cartlight.llm.toxicity import drop_toxic, fit_toxicity_model
from cartlight.llm.training import collect_training_sample
from cartlight.llm.vocabulary import Vocabulary
from cartlight.session import get_or_create_session
from cartlight.workspace import new_work_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents with a model fit on `sf_dir` labels. Duplicates get the same result."""
    sample = collect_training_sample(
        read_documents(spark, sf_dir), read_labels(spark, sf_dir), "toxic"
    )
    return drop_toxic(docs, fit_toxicity_model(sample))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest ID, per near-duplicate group. Blank texts form one group."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update `n_chars`. No rows are dropped."""
    return redact_secrets(docs, fit_scanner(bootstrap_findings(docs)))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources, including the null source, and drop rows beyond each source's weight."""
    return build_mixed_stream(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `lang`, `source`, `position`, `token_ids` and `n_tokens` for each document.

    Sorting by `position` gives the mixed stream order. All token IDs are decoded as a round-trip
    check, and the stage fails if any text does not match.
    """
    key_columns = ("doc_id", "lang", "source")
    positioned_df = with_stored_positions(docs.select(*key_columns, "text"))
    encoded_df = encode_documents(
        positioned_df, Vocabulary.load(spark), (*key_columns, "position"), verify=True
    )
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage's output is written as Parquet under the shared directory and read back, so losing an
    executor only requires recomputation within the current stage.
    """
    docs = read_documents(spark, sf_dir)
    work_dir = new_work_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the tokens")
    args = parser.parse_args()
    run(get_or_create_session("corpus-pipeline"), args.data).write.parquet(args.output)
