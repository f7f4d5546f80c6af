"""Find cliques of mutually similar sets without pairwise comparisons.

Given any centre P, suppose a set is missing m of its elements and has e extra ones. Two such sets share at
least |P| - m1 - m2 elements, out of at most |P| + e1 + e2. So all sets with m + t * e <= (1 - t) * |P| / 2
have a pairwise Jaccard similarity of at least t. A poor centre shrinks the clique but never invalidates it.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentkit.llm.rows import prepare_join_side, with_columns_evaluated_once


def _compute_clique_centres(sets: DataFrame) -> DataFrame:
    """Compute each clique's centre by majority vote. A centre is less than twice the mean candidate size."""
    gram_counts = (
        sets.select("clique", F.explode("grams").alias("gram"))
        .groupBy("clique", "gram")
        .count()
    )
    set_counts = sets.groupBy("clique").agg(F.count("*").alias("voters"))
    majority_grams = gram_counts.join(prepare_join_side(set_counts), "clique").filter(
        "2 * count > voters"
    )
    return majority_grams.groupBy("clique").agg(F.collect_list("gram").alias("centre"))


def find_clique_members(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the rows whose `grams` are close to the centre of their candidate `clique`.

    `sets` should be materialised. The result omits `grams`; any two rows in one `clique` meet the threshold.
    """
    with_centre = sets.join(prepare_join_side(_compute_clique_centres(sets)), "clique")
    with_overlap = with_columns_evaluated_once(
        with_centre,
        {"overlap": F.size(F.array_intersect("grams", "centre")).cast("long")},
    )
    centre_size = F.size("centre").cast("long")
    overlap = F.col("overlap")
    numerator, denominator = threshold.as_integer_ratio()
    distance = denominator * (centre_size - overlap) + numerator * (
        F.size("grams") - overlap
    )
    return with_overlap.filter(
        2 * distance <= (denominator - numerator) * centre_size
    ).drop("grams", "centre", "overlap")


def build_clique_edges(members: DataFrame) -> DataFrame:
    """Link each `node` to its clique's minimum node (`linked`) and sum the other members' `copies` (`links`)."""
    totals = members.groupBy("clique").agg(
        F.min("node").alias("linked"), F.sum("copies").alias("total")
    )
    return members.join(prepare_join_side(totals), "clique").selectExpr(
        "node", "linked", "total - copies AS links"
    )
