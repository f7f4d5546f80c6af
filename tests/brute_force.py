"""Single-node reference implementations of the numerical operations, independent of the library's."""

import csv
import re

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from segmentkit import layout

SCORES = list(layout.LIFESTYLE_SCORES)
FLAGS = list(layout.LIFESTYLE_FLAGS)
MEDIA = list(layout.MEDIA_SCORES)

_NUMBER_PATTERN = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", re.ASCII)


def load_table(data_dir: str, name: str = "households") -> pd.DataFrame:
    """Load a Parquet table, deduplicated, indexed and sorted by its first column."""
    pdf = pq.read_table(f"{data_dir}/{name}.parquet").to_pandas()
    return pdf.drop_duplicates(pdf.columns[0]).set_index(pdf.columns[0]).sort_index()


def to_indexed_pandas(df, *index_cols: str) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas, sorted by index columns that must form a unique key."""
    return (
        df.toArrow()
        .to_pandas()
        .set_index(list(index_cols), verify_integrity=True)
        .sort_index()
    )


def numbers(pdf: pd.DataFrame) -> pd.DataFrame:
    def parse_number(value) -> float:
        if (
            value is None
            or isinstance(value, str)
            and not _NUMBER_PATTERN.fullmatch(value)
        ):
            return np.nan
        return float(value)

    values = pdf.apply(
        lambda column: column.map(parse_number) if column.dtype == object else column
    )
    return values.astype(float).replace([np.inf, -np.inf], np.nan)


def recode_scores(pdf: pd.DataFrame, midpoint: int = 50) -> pd.DataFrame:
    return numbers(pdf).fillna(0).replace(0, midpoint)


def encode_flag_values(pdf: pd.DataFrame) -> pd.DataFrame:
    return 0.5 + 0.5 * (pdf == "Y") - 0.5 * (pdf == "U")


def column_groups(households: pd.DataFrame) -> dict[str, pd.DataFrame]:
    return {
        "scores": recode_scores(households[SCORES]),
        "flags": encode_flag_values(households[FLAGS]),
        "media": recode_scores(households[MEDIA], 5),
    }


def features(households: pd.DataFrame) -> pd.DataFrame:
    values = numbers(households.drop(columns=["file_no", "loc"]))
    values = values.loc[:, values.sum() != 0]
    return values.fillna(values.mean().where(values.nunique() > 1, values.max()))


def extract_records(data_dir: str) -> pd.DataFrame:
    """Parse the extract's valid records into string columns, indexed by line ID."""
    field_names = layout.EXTRACT_SCHEMA.fieldNames()
    records = {}
    for line_id, line in load_table(data_dir, "extract_lines")["line"].dropna().items():
        fields = next(csv.reader([line]), [])
        if len(fields) == len(field_names) and re.fullmatch(
            r" *[+-]?[0-9]+ *", fields[0]
        ):
            if -(2**63) <= int(fields[0]) < 2**63:
                records[line_id] = [field or None for field in fields]
    return pd.DataFrame.from_dict(records, orient="index", columns=field_names)


def topic_fields(data_dir: str, topic: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Split a topic's extract columns into fully numeric columns and the rest."""
    catalogue = pq.read_table(f"{data_dir}/verticals.parquet").to_pandas()
    topic_columns = set(
        catalogue["column_name"][catalogue["vertical"].str.lower() == topic]
    )
    records = extract_records(data_dir)
    fields = records[[name for name in records if name in topic_columns]]
    is_numeric = (numbers(fields).notna() == fields.notna()).all()
    return fields.loc[:, is_numeric], fields.loc[:, ~is_numeric]


def principal_components(values: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the variances and loadings (features x components) of components with non-zero variance."""
    centred = (values - values.mean()).to_numpy()
    _, singular_values, components = np.linalg.svd(centred, full_matrices=False)
    rank = np.linalg.matrix_rank(centred)
    loadings = components[:rank].T
    signs = np.sign(loadings[np.abs(loadings).argmax(axis=0), range(rank)])
    return singular_values[:rank] ** 2 / (len(values) - 1), loadings * signs


def standardise(values: pd.DataFrame) -> pd.DataFrame:
    non_constant = values.loc[:, values.nunique() > 1]
    imputed = non_constant.fillna(non_constant.mean())
    return imputed / imputed.std()


def whiten_features(households: pd.DataFrame, scale_first: bool = False) -> np.ndarray:
    values = standardise(features(households)) if scale_first else features(households)
    variances, loadings = principal_components(values)
    return (values.to_numpy() @ loadings / np.sqrt(variances))[:, :200]


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.array([np.square(points - centre).sum(axis=1) for centre in centres]).T


def cluster_quality(points: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the fraction of points assigned to their nearest centroid and the within-cluster sum of squares."""
    unique_labels, assignments = np.unique(labels, return_inverse=True)
    distances = squared_distances(
        points, [points[labels == label].mean(axis=0) for label in unique_labels]
    )
    return (distances.argmin(axis=1) == assignments).mean(), distances[
        range(len(assignments)), assignments
    ].sum()


def kmeans_inertia(points: np.ndarray, k: int, n_init: int = 10) -> float:
    """Return the lowest inertia across `n_init` runs of standard k-means."""
    points = points - points.mean(axis=0)
    sq_norms = np.square(points).sum(axis=1)
    rng = np.random.default_rng(k)
    best_inertia = np.inf

    def compute_sq_distances(centres: np.ndarray) -> np.ndarray:
        return np.maximum(
            sq_norms[:, None] - 2 * points @ centres.T + np.square(centres).sum(axis=1),
            1e-300,
        )

    for _ in range(n_init):
        centres, weights = np.empty((k, points.shape[1])), np.full(len(points), 1e300)
        for i in range(k):
            centres[i] = points[rng.choice(len(points), p=weights / weights.sum())]
            weights = np.minimum(
                weights, compute_sq_distances(centres[i : i + 1])[:, 0]
            )
        for _ in range(30):
            means = (
                pd.DataFrame(points)
                .groupby(compute_sq_distances(centres).argmin(axis=1))
                .mean()
            )
            centres[means.index] = means
        best_inertia = min(
            best_inertia, compute_sq_distances(centres).min(axis=1).sum()
        )
    return best_inertia


def fit_daily_minibatch_kmeans(
    updates: pd.DataFrame, initial_centres: pd.DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    centres = recode_scores(initial_centres[SCORES]).to_numpy()
    counts = np.zeros(len(initial_centres))
    for _, batch in updates.groupby(updates["received_at"].dt.date):
        points = recode_scores(batch[SCORES]).to_numpy()
        labels = squared_distances(points, centres).argmin(axis=1)
        for label in set(labels):
            members = points[labels == label]
            centres[label] = (counts[label] * centres[label] + members.sum(axis=0)) / (
                counts[label] + len(members)
            )
            counts[label] += len(members)
    return centres, counts
