"""Detect licence notices by classifying paragraphs and confirming candidate families against templates.

The classifier is a multinomial logistic regression on binary unigram and bigram features. An L1 penalty
keeps the weights sparse, so the fitted model is embedded as a small literal in an SQL expression and
scanning needs no shuffle. Probabilities are calibrated by fitting a temperature and an `unknown` class
bias on held-out paragraphs.
"""

import json
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmentkit.functions.draws import DEFAULT_SEED, seeded_uniform
from segmentkit.llm.arrays import bind, index_range, prefix_sums
from segmentkit.llm.licence_templates import (
    NAMES,
    NOTICES,
    OTHER_NAMES,
    OTHER_PASSAGES,
    PASSAGES,
    RELATED_FAMILIES,
)
from segmentkit.llm.rows import (
    bounded_sample,
    literal_table,
    with_columns_evaluated_once,
)
from segmentkit.llm.text import WORD_PATTERN, document_text, matches
from segmentkit.sources.workspace import checkpoint

UNKNOWN = "unknown"
MAX_EXAMPLES = 20_000
BACKGROUND_PARAGRAPHS = 2_000
MAX_FEATURES = 4_000
MIN_SIMILARITY = 0.8

_PARAGRAPH_BREAK = r"(?<![\p{L},]\r?)\n"
"""Matches line breaks except mid-sentence ones, so hard-wrapped licence text stays in one paragraph."""

_LICENCE_KEYWORD_PATTERN = r"(?i)licen[cs]|copyright|rights reserved|public domain|permission|warrant|redistribut|proprietary"
_MAX_BACKGROUND_LENGTH = 2_000
_TEMPERATURES = (0.4, 0.5, 0.65, 0.8, 1.0, 1.25, 1.6, 2.0, 3.0)
_UNKNOWN_BIASES = (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)


def _json_literal(value: dict, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)


def _extract_word_ngrams(text: Column) -> Column:
    """Extract lowercase word unigrams and bigrams, ignoring punctuation."""

    def append_bigrams(words: Column) -> Column:
        bigrams = F.transform(
            index_range(F.size(words) - 1),
            lambda i: F.concat_ws(" ", words[i], words[i + 1]),
        )
        return F.concat(words, bigrams)

    return bind(matches(F.lower(text), r"[\p{L}\p{N}]+"), append_bigrams)


def _softmax(logits: Column) -> Column:
    exp_logits = bind(
        logits,
        lambda values: F.transform(
            values, lambda logit: F.exp(logit - F.array_max(values))
        ),
    )
    return bind(
        exp_logits,
        lambda values: F.transform(
            values, lambda one: one / F.aggregate(values, F.lit(0.0), _add)
        ),
    )


def _add(one: Column, other: Column) -> Column:
    return one + other


@dataclass(frozen=True)
class LicenceClassifier:
    """Linear classifier with per-family intercepts and n-gram weights. The first family is `UNKNOWN`."""

    families: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]

    def logits(self, ngrams: Column) -> Column:
        """Compute each family's logit from a paragraph's n-grams."""
        weight_map = _json_literal(self.weights, "map<string,array<double>>")
        features = F.array_distinct(
            F.filter(ngrams, lambda ngram: ngram.isin(list(self.weights)))
        )
        return F.aggregate(
            features,
            F.lit(self.intercepts),
            lambda acc, ngram: F.zip_with(acc, weight_map[ngram], _add),
        )

    def calibrated(self, held_out: DataFrame) -> "LicenceClassifier":
        """Return a copy with the temperature and `unknown` bias that minimise log loss on (`grams`, `label`).

        Targets are smoothed as in Platt scaling, to avoid overconfidence when no example is misclassified.
        """
        grid = [
            {"temperature": temp, "bias": bias}
            for temp in _TEMPERATURES
            for bias in _UNKNOWN_BIASES
        ]
        params = F.inline(
            _json_literal(grid, "array<struct<temperature:double,bias:double>>")
        )
        trials = with_columns_evaluated_once(
            held_out, {"logits": self.logits(F.col("grams"))}
        ).select("label", "logits", params)
        scaled_logits = F.expr(
            "transform(logits, (logit, at) -> logit / temperature + if(at = 0, bias, 0))"
        )
        smoothing = 1 / (held_out.count() + 2)
        loss = bind(
            F.transform(
                _softmax(scaled_logits),
                lambda probability: -F.log(probability + 1e-300),
            ),
            lambda class_losses: (1 - smoothing) * class_losses[F.col("label")]
            + smoothing
            * F.aggregate(class_losses, F.lit(0.0), _add)
            / len(self.families),
        )
        mean_losses = trials.groupBy("temperature", "bias").agg(
            F.avg(loss).alias("loss")
        )
        temperature, bias, _ = mean_losses.orderBy(
            "loss", "temperature", "bias"
        ).first() or (1.0, 0.0, None)
        intercepts = [value / temperature for value in self.intercepts]
        weights = {
            ngram: [value / temperature for value in row]
            for ngram, row in self.weights.items()
        }
        return replace(
            self, intercepts=[intercepts[0] + bias, *intercepts[1:]], weights=weights
        )


def build_template_examples(
    docs: DataFrame, max_background: int = BACKGROUND_PARAGRAPHS
) -> DataFrame:
    """Generate labelled paragraphs (`text`, `family`) from templates for an unlabelled corpus.

    The `unknown` examples are hard negatives plus up to `max_background` corpus paragraphs with no
    licence keywords. Each notice appears both on its own and appended to some of those paragraphs.
    """
    name_examples = [
        (notice.format(name), family, 2)
        for family, names in {**NAMES, UNKNOWN: OTHER_NAMES}.items()
        for name in names
        for notice in NOTICES
    ]
    passage_examples = [
        (text, family, 12)
        for family, texts in {**PASSAGES, UNKNOWN: OTHER_PASSAGES}.items()
        for text in texts
    ]
    notices = literal_table(
        docs.sparkSession,
        "notice string, family string, showings int",
        name_examples + passage_examples,
    )

    paragraphs = docs.select(
        F.explode(F.split(document_text(), _PARAGRAPH_BREAK)).alias("text")
    )
    short_paragraphs = paragraphs.filter(
        F.col("text").rlike(WORD_PATTERN) & (F.length("text") <= _MAX_BACKGROUND_LENGTH)
    )
    background = bounded_sample(
        short_paragraphs, "text", max_background, DEFAULT_SEED
    ).filter(~F.col("text").rlike(_LICENCE_KEYWORD_PATTERN))
    background = checkpoint(
        background.withColumn("number", F.row_number().over(Window.orderBy("text")))
    )

    replicated = notices.withColumn(
        "showing", F.explode(index_range(F.col("showings") + 1))
    )
    background_id = F.when(
        F.col("showing") > 0,
        1 + F.pmod(F.xxhash64("notice", "showing"), max(background.count(), 1)),
    )
    augmented = replicated.withColumn("number", background_id).join(
        F.broadcast(background), "number", "left"
    )
    return augmented.select(
        F.concat_ws(" ", "text", "notice").alias("text"), "family"
    ).union(background.select("text", F.lit(UNKNOWN)))


def _fit_weights(examples: DataFrame, families: list[str]) -> LicenceClassifier:
    counts = examples.select(F.explode("grams").alias("gram")).groupBy("gram").count()
    vocabulary = [
        row.gram
        for row in counts.orderBy(F.desc("count"), "gram").limit(MAX_FEATURES).collect()
    ]
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    )
    regression = LogisticRegression(
        family="multinomial",
        regParam=2e-4,
        elasticNetParam=0.5,
        standardization=False,
        maxIter=60,
    )
    model = regression.fit(vectorizer.transform(examples))
    coefficients = zip(vocabulary, model.coefficientMatrix.toArray().T.tolist())
    weights = {ngram: row for ngram, row in coefficients if any(row)}
    return LicenceClassifier(
        families, model.interceptVector.toArray().tolist(), weights
    )


def fit_licence_classifier(
    labelled: DataFrame, max_examples: int = MAX_EXAMPLES
) -> LicenceClassifier:
    """Fit on at most `max_examples` distinct (`text`, `family`) rows, holding out 20% for calibration.

    Rows with a null text or family are dropped. Negative examples must be labelled `unknown`.
    """
    sample = checkpoint(
        bounded_sample(
            labelled.select("text", "family").dropna(),
            "text",
            max_examples,
            DEFAULT_SEED,
        )
    )
    families = [
        UNKNOWN,
        *sorted(set(sample.agg(F.collect_set("family")).first()[0]) - {UNKNOWN}),
    ]
    if len(families) < 2:
        raise ValueError("No example names a licence family")
    label = (F.array_position(F.lit(families), F.col("family")) - 1).cast("int")
    examples = sample.select(
        label.alias(
            "label", metadata={"ml_attr": {"type": "nominal", "vals": families}}
        ),
        F.array_distinct(_extract_word_ngrams(F.col("text"))).alias("grams"),
        (seeded_uniform("text", "calibration") < 0.2).alias("held_out"),
    )
    examples = checkpoint(examples)
    return _fit_weights(examples.filter("NOT held_out"), families).calibrated(
        examples.filter("held_out")
    )


def _closest_template(ngrams: Column, family: Column) -> Column:
    """Return the family's template with the highest n-gram containment in the paragraph; ties go to the longest."""
    templates = {
        name: [*NAMES.get(name, ()), *PASSAGES.get(name, ())]
        for name in sorted({*NAMES, *PASSAGES})
    }

    def score_template(template: Column) -> Column:
        return bind(
            F.array_distinct(_extract_word_ngrams(template)),
            lambda template_ngrams: F.struct(
                (
                    F.size(F.array_intersect(ngrams, template_ngrams))
                    / F.size(template_ngrams)
                ).alias("similarity"),
                F.size(template_ngrams).alias("size"),
                template.alias("template"),
            ),
        )

    return F.array_max(
        F.transform(
            _json_literal(templates, "map<string,array<string>>")[family],
            score_template,
        )
    )


def _find_candidate_families(
    ngrams: Column, logits: Column, families: list[str]
) -> Column:
    """Return every family that scores above `unknown`, with its probability and closest template."""

    def build_candidate(index: Column) -> Column:
        family = F.lit(families)[index]
        return F.struct(
            family.alias("family"),
            _softmax(logits)[index].alias("probability"),
            (index == F.array_position(logits, F.array_max(logits)) - 1).alias(
                "likeliest"
            ),
            _closest_template(ngrams, family).alias("closest"),
        )

    return F.transform(
        F.filter(index_range(F.size(logits)), lambda i: logits[i] > logits[0]),
        build_candidate,
    )


def _is_confirmed(
    candidate: Column, candidates: Column, min_similarity: float
) -> Column:
    """Check that the candidate's template meets `min_similarity` and no related candidate matches better."""
    related_families = _json_literal(
        {name: group for group in RELATED_FAMILIES for name in group},
        "map<string,array<string>>",
    )
    similarity = candidate["closest"]["similarity"]
    better_matches = F.filter(
        candidates, lambda other: other["closest"]["similarity"] > similarity
    )
    has_better_related = F.arrays_overlap(
        related_families[candidate["family"]], better_matches["family"]
    ).eqNullSafe(True)
    return (similarity >= min_similarity).eqNullSafe(True) & ~has_better_related


def _detect_notices(
    paragraph: Column, end: Column, classifier: LicenceClassifier, min_similarity: float
) -> Column:
    """Return the notices in the paragraph ending at offset `end`, or null if `unknown` scores highest."""

    def build_notices(candidates: Column) -> Column:
        return F.transform(
            F.filter(
                candidates,
                lambda one: one["likeliest"]
                | _is_confirmed(one, candidates, min_similarity),
            ),
            lambda one: F.struct(
                (end - F.length(paragraph)).alias("start"),
                end.alias("end"),
                one["family"].alias("family"),
                one["probability"].alias("probability"),
                one["closest"]["template"].alias("template"),
                one["closest"]["similarity"].alias("similarity"),
                _is_confirmed(one, candidates, min_similarity).alias("confirmed"),
            ),
        )

    def classify_paragraph(ngrams: Column, logits: Column) -> Column:
        notices = bind(
            _find_candidate_families(ngrams, logits, classifier.families), build_notices
        )
        return F.when((F.size(ngrams) > 0) & (F.array_max(logits) > logits[0]), notices)

    return bind(
        _extract_word_ngrams(paragraph),
        lambda ngrams: bind(
            classifier.logits(ngrams), lambda logits: classify_paragraph(ngrams, logits)
        ),
    )


def scan_licences(
    docs: DataFrame,
    classifier: LicenceClassifier,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Add `notices`, the sorted confirmed `families`, and the most probable of those as `licence`.

    A notice is a paragraph span (`start`, `end`, in code points) with a `family` and `probability`. It is
    `confirmed` if it contains at least a `min_similarity` fraction of the n-grams of a `template` for that
    family and no related family matches better (so an LGPL notice is not confirmed as GPL). Among the
    families that score above `unknown`, a notice is emitted for each confirmed one and always for the
    most probable one; their probabilities come from the same softmax. `licence` is `unknown` if no notice
    is confirmed, and ties go to the family that sorts last.

    Rows are processed independently, so ids are ignored and duplicate rows get identical results. Null
    and empty texts have no notices, and long texts are scored in full. Other columns are preserved
    unless an output column has the same name. Empty input returns an empty DataFrame.
    """

    def scan_paragraphs(paragraphs: Column) -> Column:
        next_starts = prefix_sums(
            F.transform(paragraphs, lambda paragraph: F.length(paragraph) + 1)
        )
        notices = F.zip_with(
            paragraphs,
            next_starts,
            lambda one, next_start: _detect_notices(
                one, next_start - 1, classifier, min_similarity
            ),
        )
        return F.flatten(F.array_compact(notices))

    scanned = with_columns_evaluated_once(
        docs,
        {"notices": bind(F.split(document_text(), _PARAGRAPH_BREAK), scan_paragraphs)},
    )
    confirmed = F.filter("notices", lambda notice: notice["confirmed"])
    top_notice = F.array_max(
        F.transform(
            confirmed, lambda n: F.struct(n["probability"], n["family"].alias("family"))
        )
    )
    return scanned.withColumns(
        {
            "families": F.sort_array(F.array_distinct(confirmed["family"])),
            "licence": F.coalesce(top_notice["family"], F.lit(UNKNOWN)),
        }
    )
