"""From raw documents to packed training sequences.

Each stage is a function of ``(spark, docs, folder)``. Its result is written and read again as the next
stage's documents, so a lost executor repeats one stage at most. ``folder`` holds the tables, of which the quality
rules read ``labels``. Extra columns are carried along, whatever their names; without documents, every stage gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.common import Scratch
from contrail.llm.exact_dedup import content_sort
from contrail.llm.mixing import mixture, topic_of
from contrail.llm.near_dup import near_duplicates
from contrail.llm.packing import pack
from contrail.llm.quality_rules import judge
from contrail.llm.queries import MIXTURE, TOPICS, documents, labels


def _apart(docs: DataFrame, *names: str) -> tuple[DataFrame, dict[str, str]]:
    """The documents with the columns ``names``, where they have them, under other names, and how to name them back."""
    aside = {n: f"{n} of the documents" for n in names if n in docs.columns}
    return docs.withColumnsRenamed(aside), {new: old for old, new in aside.items()}


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that neither the fixed nor the learned rules reject. Null and empty texts are rejected; repeated rows are treated alike."""
    free, back = _apart(docs, "verdict")
    return judge(free, labels(spark, folder)).where("verdict.kept").drop("verdict").withColumnsRenamed(back).select(*docs.columns)


def exact_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents with the same text, the one with the smallest id. A null text equals an empty one; of repeated rows one stays."""
    return content_sort(docs, carry=docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates (five-word shingles, 80 % in common), the one with the smallest id.

    Texts without words are duplicates of nothing. A null id is the largest; between equal ids, a hash of the text decides.
    """
    free, back = _apart(docs, "_row")
    rows = Scratch(spark, "near-dedup").store(free.withColumn("_row", F.monotonically_increasing_id()), "rows")  # ids may repeat; stored numbers don't change
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"), "_row")
    groups = near_duplicates(rows, id_col="_row").select("_row", "component_id").join(rows.select("_row", order.alias("order")), "_row")
    stays = groups.groupBy("component_id").agg(F.min("order").alias("first")).select(F.col("first._row").alias("_row"))
    return rows.join(stays, "_row", "left_semi").drop("_row").withColumnsRenamed(back).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A sample in which sources, languages and topics have their target weights. Null is a value of its own; repeated rows go together."""
    free, back = _apart(docs, "topic", "mix")
    mixed = mixture(free.withColumn("topic", topic_of(F.col("text"), TOPICS)), MIXTURE, share=0.7)
    return mixed.where("mix.selected").drop("topic", "mix").withColumnsRenamed(back).select(*docs.columns)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document in sequences of at most 4,096 tokens. A null or empty text is its end token."""
    return pack(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("mix sources", mix_sources),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; returns the packed sequences."""
    docs, scratch = documents(spark, folder), Scratch(spark, "corpus-pipeline")
    for k, (_, stage) in enumerate(STAGES):
        docs = scratch.store(stage(spark, docs, folder), f"stage-{k}")
        if k:
            scratch.drop(f"stage-{k - 1}")
    return docs
