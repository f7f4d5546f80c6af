"""Pure-Python reference implementations of the exact operators."""

import math
import re
from collections import Counter
from fractions import Fraction

from tests.llm.corpora import ascii_lower, document_order, words_of


def sliding_windows(items, size):
    return [tuple(items[i : i + size]) for i in range(len(items) - size + 1)]


def covered_positions(items, size, is_hit):
    return {
        i + offset
        for i, window in enumerate(sliding_windows(items, size))
        if is_hit(window)
        for offset in range(size)
    }


def quality_measurements(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigram_counts = Counter(sliding_windows(words, 3))
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(covered_positions(words, 3, lambda trigram: trigram_counts[trigram] > 1)),
    )


def secrets(text, rules):
    matches = [
        (match.start(), rule_idx, match.end())
        for rule_idx, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.value_group]) >= rule.min_length
    ]
    return [
        (rules[rule_idx].kind, start, end) for start, rule_idx, end in sorted(matches)
    ]


def contamination(texts, benchmark_items, window):
    """Yield the word count, contaminated word count and matching benchmark item IDs for each text."""

    def tokenise(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    ngram_index = {}
    for item_id, text in benchmark_items:
        if words := tokenise(text):
            for ngram in sliding_windows(words, min(window, len(words))):
                ngram_index.setdefault(ngram, set()).add(item_id)
    sizes = set(map(len, ngram_index))
    for words in map(tokenise, texts):
        hit_positions = set().union(
            *(
                covered_positions(words, size, ngram_index.__contains__)
                for size in sizes
            )
        )
        ids = set().union(
            *(
                ngram_index.get(ngram, ())
                for size in sizes
                for ngram in sliding_windows(words, size)
            )
        )
        yield len(words), len(hit_positions), sorted(ids - {None})


def remove_repeated_passages(texts, window):
    counts = Counter(
        ngram for text in texts for ngram in sliding_windows(words_of(text), window)
    )
    for words in map(words_of, texts):
        duplicate_positions = covered_positions(
            words, window, lambda ngram: counts[ngram] > 1
        )
        yield [word for pos, word in enumerate(words) if pos not in duplicate_positions]


def jaccard_components(rows, shingle_size, threshold):
    """Yield each row's ID, distinct shingle count, minimum ID in its connected component and degree."""
    docs = [words_of(ascii_lower(text)) for _, text in rows]
    shingle_sets = [
        (
            set(map(hash, sliding_windows(doc, min(shingle_size, len(doc)))))
            if doc
            else set()
        )
        for doc in docs
    ]
    min_similarity = Fraction(str(threshold))
    neighbours = [set() for _ in rows]
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            if not left.isdisjoint(right) and len(left & right) >= min_similarity * len(
                left | right
            ):
                neighbours[i].add(j)
                neighbours[j].add(i)
    for node, (doc_id, _) in enumerate(rows):
        visited, frontier = {node}, {node}
        while frontier := set().union(*(neighbours[j] for j in frontier)) - visited:
            visited |= frontier
        component_id = min(
            (rows[j][0] for j in visited if rows[j][0] is not None), default=None
        )
        yield doc_id, len(shingle_sets[node]), component_id, len(neighbours[node])


def remove_repeated_lines(rows, min_lines, long_line):
    """Map each distinct row to its text after line deduplication."""
    seen, deduped = set(), {}
    for row in sorted(set(rows), key=document_order):
        lines = (row[1] or "").split("\n")
        nonblank = [pos for pos, line in enumerate(lines) if words_of(line)]
        removed = set()
        for i, pos in enumerate(nonblank):
            size = 1 if len(lines[pos]) >= long_line else min_lines
            run = tuple(lines[j] for j in nonblank[i : i + size])
            full_run = tuple(lines[j] for j in nonblank[i : i + min_lines])
            for candidate, required_len in ((run, size), (full_run, min_lines)):
                if len(candidate) == required_len and candidate in seen:
                    removed.update(
                        range(
                            pos,
                            [
                                *nonblank[i + required_len : i + required_len + 1],
                                len(lines),
                            ][0],
                        )
                    )
            seen.update((run, full_run))
        deduped[row] = (
            "\n".join(line for pos, line in enumerate(lines) if pos not in removed)
            if removed
            else row[1]
        )
    return deduped


def add_one_scores(texts, training_texts):
    """Yield each text's token count, in-vocabulary token count and add-one smoothed log10 probability."""

    def tokenise(text):
        return [*words_of(ascii_lower(text)), None]

    counts = Counter(token for text in training_texts for token in tokenise(text))
    total = counts.total() + len(counts) + 1
    for tokens in map(tokenise, texts):
        score = sum(math.log10((counts[token] + 1) / total) for token in tokens)
        yield len(tokens), sum(token in counts for token in tokens), score
