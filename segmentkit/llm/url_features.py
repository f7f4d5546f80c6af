"""URL parsing and lexical feature extraction."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from segmentkit.llm.arrays import bind, index_range
from segmentkit.llm.text import ascii_lower, count_characters, count_matches, matches

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def _url() -> Column:
    return F.coalesce(F.col("url").cast("string"), F.lit(""))


def url_host() -> Column:
    """Extract the ASCII-lowercased host of `url`, between the first `://` and `/`, `?` or `#`; empty if absent."""
    return ascii_lower(F.regexp_extract(_url(), _HOST_AND_PATH, 1))


def url_path() -> Column:
    """Extract the path of `url`, between the host and `?` or `#`; empty if there is no `://`."""
    return F.regexp_extract(_url(), _HOST_AND_PATH, 2)


def host_suffix(host: Column) -> Column:
    """Extract the last label (top-level domain) of a host, without the port."""
    return F.substring_index(F.substring_index(host, ".", -1), ":", 1)


def entropy(text: Column) -> Column:
    """Compute character-level Shannon entropy in bits, using the run lengths of the sorted characters."""

    def compute_entropy(sorted_chars: Column) -> Column:
        total = F.size(sorted_chars)
        run_starts = F.filter(
            index_range(total),
            lambda i: ~sorted_chars[i].eqNullSafe(F.get(sorted_chars, i - 1)),
        )
        probabilities = bind(
            run_starts,
            lambda runs: F.transform(
                runs,
                lambda start, i: (F.nvl(F.get(runs, i + 1), total) - start) / total,
            ),
        )
        return F.aggregate(
            probabilities, F.lit(0.0), lambda acc, p: acc - p * F.log2(p)
        )

    return bind(F.sort_array(matches(text, "(?s).")), compute_entropy)


def _digit_ratio(text: Column) -> Column:
    return count_characters(text, "[0-9]") / F.greatest(F.length(text), F.lit(1))


def lexical_features(host: Column, path: Column) -> dict[str, Column]:
    """Build numeric features from the `url` column and its host and path. Features are never null."""
    url = _url()
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "query_length": F.length(query),
        "host_depth": count_matches(host, r"[^.]+"),
        "path_depth": count_matches(path, r"[^/]+"),
        "digit_ratio": _digit_ratio(url),
        "host_digit_ratio": _digit_ratio(host),
        "host_hyphens": count_characters(host, "-"),
        "entropy": entropy(url),
        "host_entropy": entropy(host),
        "parameters": count_matches(query, r"[^&]+"),
        "escapes": count_characters(url, "%"),
    }
