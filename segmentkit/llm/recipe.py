"""The standard corpus recipe: abusive stem learning, the source-to-domain mapping, and mixture weights."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentkit.llm.abusive_stems import learn_abusive_stems
from segmentkit.llm.mixing import MixtureLevel, Mixture, mix_sources
from segmentkit.sources.filesystem import FileSystem
from segmentkit.sources.tables import scan_parquet, table_path

# Documents with an unlisted or null source are treated as general web text.
DEFAULT_DOMAIN = "web"
DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7"),
    "forums": ("src8", "src9"),
}
STANDARD_MIXTURE = Mixture(
    levels=(
        MixtureLevel(
            "domain", {"web": 0.45, "books": 0.25, "news": 0.2, "forums": 0.1}
        ),
        MixtureLevel(
            "lang", {"en": 0.5, "de": 0.15, "es": 0.15, "fr": 0.15}, other_weight=0.05
        ),
        MixtureLevel("source"),
    ),
    max_epochs=2,
)


def learn_stems_from_labels(docs: DataFrame, data_dir: str) -> list[str]:
    """Learn abusive stems from the `labels` table in `data_dir`, or return an empty list if it is missing."""
    spark = docs.sparkSession
    labels_path = table_path(data_dir, "labels")
    if not FileSystem(spark, labels_path).exists(labels_path):
        return []
    return learn_abusive_stems(
        docs, scan_parquet(spark, labels_path, ["doc_id", "toxic"])
    )


def mix_by_recipe(docs: DataFrame) -> DataFrame:
    """Derive each document's `domain` from its `source`, then sample the standard mixture with `mix_sources`."""
    cases = [
        F.when(F.col("source").isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    ]
    return mix_sources(
        docs.withColumn("domain", F.coalesce(*cases, F.lit(DEFAULT_DOMAIN))),
        STANDARD_MIXTURE,
    )
