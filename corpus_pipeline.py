"""Turn raw documents into a training mix: filter, deduplicate, decontaminate and mix them.

Each stage takes ``(spark, docs, sf_dir)``. ``sf_dir`` is a directory with the Parquet tables ``documents``, ``labels``
and ``benchmark``. All stages except the last preserve their input columns, regardless of column names, and
every stage returns an empty DataFrame for empty input.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.llm.decontamination import find_contamination
from tallymart.llm.jaccard import drop_near_duplicates
from tallymart.llm.mixing import mix_sources
from tallymart.llm.quality import evaluate_quality
from tallymart.llm.queries import line_model, read_table, rotating_weights
from tallymart.llm.repeats import remove_repeats
from tallymart.operators.lineage import materialize_as_table
from tallymart.session import build_session, tune_shuffle_partitions


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicates get the same result."""
    model = line_model(spark, sf_dir)
    return _filter_by_operator(
        docs, lambda df: evaluate_quality(df, model), F.col("kept")
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest id per group. Texts with no words form a group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a lower id, and drop documents this leaves with no words.

    Null texts and rows with a null id pass through unchanged, and duplicate rows get the same result.
    """
    keep_condition = (F.col("n_removed") == 0) | F.col("text").rlike(r"\S")
    return _filter_by_operator(docs, _remove_repeats_and_recount, keep_condition)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with 5% or more of their words in benchmark passages. Texts with no words are kept."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _filter_by_operator(
        docs, lambda df: find_contamination(df, benchmark), ~F.col("contaminated")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the mix, with one row per document chunk; ``shard``, ``block`` and ``position`` define the order.

    A null source is treated as its own source, and texts with no words produce no chunks.
    """
    return (
        mix_sources(docs, rotating_weights)
        .texts(docs)
        .withColumn("n_chars", F.length("text").cast("long"))
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written as Parquet to the shared directory and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline on a folder of tables, and write the mix in training order, with a folder for each shard."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the mix")
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    tune_shuffle_partitions(spark, f"{args.tables}/documents.parquet")
    mix = (
        run(spark, args.tables)
        .repartition("shard")
        .sortWithinPartitions("shard", "block", "position")
    )
    mix.write.partitionBy("shard").parquet(args.output)


def _filter_by_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Apply ``operator`` and filter its output. Non-text columns are packed in a struct so it cannot overwrite them."""
    other_cols = [name for name in docs.columns if name != "text"]
    packed = docs.select(
        "doc_id",
        "text",
        F.struct(*[_quote_identifier(name) for name in other_cols]).alias("others"),
    )
    return (
        operator(packed)
        .filter(condition)
        .select("text", "others.*")
        .select(*map(_quote_identifier, docs.columns))
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _remove_repeats_and_recount(packed: DataFrame) -> DataFrame:
    deduped = remove_repeats(packed)
    if "n_chars" not in packed.schema["others"].dataType.names:
        return deduped
    updated_others = F.col("others").withField("n_chars", F.length("text").cast("long"))
    return deduped.withColumn(
        "others",
        F.when(F.col("n_removed") > 0, updated_others).otherwise(F.col("others")),
    )


if __name__ == "__main__":
    main()
