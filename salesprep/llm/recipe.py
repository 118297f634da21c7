"""Settings and models shared by the built-in corpus queries and the pipeline."""

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession

from salesprep.llm.decision_list import DecisionList
from salesprep.llm.quality import learn_quality_rules
from salesprep.llm.tables import is_held_out, read_corpus
from salesprep.llm.toxicity import ToxicityModel, train_toxicity_model

TOXICITY_THRESHOLD = 0.7

# Weights assigned round-robin to the sources, sorted by code point with nulls last.
SOURCE_WEIGHTS = (5, 2, 1)


def quality_rules(spark: SparkSession, data_dir: str) -> DecisionList:
    """Learn filtering rules from the corpus's quality labels."""
    docs, labels = (
        read_corpus(spark, data_dir, name) for name in ("documents", "labels")
    )
    return learn_quality_rules(docs, labels)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the held-out split."""
    docs, labels = (
        read_corpus(spark, data_dir, name) for name in ("documents", "labels")
    )
    return train_toxicity_model(docs, labels.filter(~is_held_out()))


def source_weights(
    docs: DataFrame, max_sources: int = 1_000_000
) -> dict[str | None, int]:
    """Assign each source a weight. Raise ValueError above ``max_sources`` to bound the collect."""
    sources = [
        row.source for row in docs.select("source").distinct().take(max_sources + 1)
    ]
    if len(sources) > max_sources:
        raise ValueError(f"a mix can weigh at most {max_sources} sources")
    sorted_sources = sorted(sources, key=lambda source: (source is None, source))
    return dict(zip(sorted_sources, cycle(SOURCE_WEIGHTS)))
