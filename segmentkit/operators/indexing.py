"""Encode category codes as frequency-ranked indexes.

The mapping is persisted as a table and applied with joins. Unlike with `StringIndexer`, the codes are
never collected to the driver, so there is no limit on column cardinality.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentkit.operators.ordering import add_row_numbers
from segmentkit.operators.profiling import distinct_values
from segmentkit.operators.sizing import broadcast_if_small
from segmentkit.sources.store import Store


@dataclass(frozen=True)
class CategoryIndex:
    """Indexes each column's codes from 0 by descending frequency, breaking ties by code point."""

    mapping: DataFrame
    """Lookup table with `column_name`, `cell_value`, `row_count` and `index`."""
    sizes: dict[str, int]
    """The number of distinct codes per column."""

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], store: Store
    ) -> "CategoryIndex":
        """Rank the non-null codes of string columns, and store the result as `category_indexes`."""
        counts = distinct_values(df, columns).filter("cell_value IS NOT NULL")
        sorted_counts = counts.orderBy("column_name", F.desc("row_count"), "cell_value")
        stored_counts = store.write("category_counts", sorted_counts)
        cardinalities = dict(stored_counts.groupBy("column_name").count().collect())
        sizes = {name: cardinalities.get(name, 0) for name in columns}

        first_rows = [
            1 + sum(sizes[other] for other in sizes if other < name) for name in sizes
        ]
        first_row = F.map_from_arrays(F.lit(list(sizes)), F.lit(first_rows))[
            F.col("column_name")
        ]
        index = (F.col("row_no") - first_row).cast("double")
        mapping = (
            add_row_numbers(stored_counts).withColumn("index", index).drop("row_no")
        )
        return cls(store.write("category_indexes", mapping), sizes)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add `<name>_index` for each column. Null and unseen codes get the next unused index."""
        columns = df.columns
        for name, size in self.sizes.items():
            lookup = self.mapping.filter(F.col("column_name") == name).select(
                F.col("cell_value").alias(name), F.col("index").alias(f"{name}_index")
            )
            df = df.join(broadcast_if_small(lookup, size), name, "left")
        default_indexes = {
            f"{name}_index": float(size) for name, size in self.sizes.items()
        }
        return df.select(*columns, *default_indexes).fillna(default_indexes)
