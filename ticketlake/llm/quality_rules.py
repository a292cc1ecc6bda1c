"""Quality filtering by weak supervision, using only built-in Spark functions.

Each rule is a labeling function over text statistics that votes good, votes bad or abstains.
Expectation-maximisation (EM) then estimates each rule's accuracy on good and bad documents without labels
(Dawid and Skene, 1979). Documents are classified by their posterior probability of being good, so a single
unreliable rule cannot reject a document, as it would if all rules had to pass.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ticketlake.functions.columns import let
from ticketlake.llm.corpus import (
    WHITESPACE_CHARS,
    deduplicate_by_key,
    null_to_empty,
    extract_words,
)
from ticketlake.operators.execution import checkpoint, with_columns_once
from ticketlake.operators.joins import join_summary

GOOD, ABSTAIN, BAD = 1, 0, -1

# Hard filter: matching documents are rejected regardless of the votes.
BASE_FAILURE_CONDITION = "n_words < 50 or 100 * n_repeat_words > 50 * n_words"

# The model is fitted on document counts per vote pattern, and there are up to 3 ** n_rules patterns.
MAX_RULES = 12

# Priors of the label model, and their strength as a pseudo-count of documents.
PRIOR_SHARE_GOOD = 0.8
PRIOR_ACCURACY_ON_GOOD = 0.95
PRIOR_ACCURACY_ON_BAD = 0.5
PRIOR_DOCUMENTS = 10

# These bounds keep every rule better than chance, so the latent classes stay aligned with good and bad.
ACCURACY_BOUNDS_ON_GOOD = (0.85, 0.9999)
ACCURACY_BOUNDS_ON_BAD = (0.2, 0.95)


@dataclass(frozen=True)
class Rule:
    """A labeling function defined by SQL predicates on ``text_signals``. If both are true, it votes bad."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        """Return the rule's vote as a column. All rules abstain on text with no words."""
        raw_vote = when(expr(self.bad), BAD).when(expr(self.good), GOOD)
        return coalesce(when(col("n_words") > 0, raw_vote), lit(ABSTAIN))


DEFAULT_RULES = (
    Rule("symbols", "n_symbols <= 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    Rule(
        "word_length",
        "word_chars / n_words between 3.5 and 7",
        "word_chars / n_words not between 3 and 10",
    ),
    Rule(
        "letters",
        "n_non_letters <= 0.1 * word_chars",
        "n_non_letters > 0.25 * word_chars",
    ),
    Rule(
        "letterless_words",
        "n_letterless_words <= 0.1 * n_words",
        "n_letterless_words > 0.2 * n_words",
    ),
    Rule(
        "function_words",
        "n_short_words >= 0.15 * n_words",
        "n_short_words < 0.1 * n_words",
    ),
    Rule("capitals", "n_capitals <= 0.1 * word_chars", "n_capitals > 0.3 * word_chars"),
    Rule(
        "doubled_marks",
        "n_doubled_marks <= 0.02 * n_words",
        "n_doubled_marks > 0.1 * n_words",
    ),
    Rule(
        "line_endings",
        "n_ended_lines >= 0.6 * n_lines",
        "n_ended_lines < 0.12 * n_lines",
    ),
    Rule(
        "repeated_lines", "n_dup_lines <= 0.1 * n_lines", "n_dup_lines > 0.3 * n_lines"
    ),
    Rule(
        "repeated_phrases",
        "n_repeat_words <= 0.2 * n_words",
        "n_repeat_words > 0.5 * n_words",
    ),
)

# Signals that count regex matches. Character-level patterns run on text with a-z stripped out.
CHARACTER_SIGNALS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_non_letters": r"[^ \p{L}\p{M}]",
    "n_capitals": r"\p{Lu}",
    "n_doubled_marks": r"[!?#*$%&|<>~=]{2,}+",
}
# Word-level patterns run on space-padded words. Short words are a language-agnostic proxy for function words.
WORD_SIGNALS = {
    "n_letterless_words": r" [^ \p{L}]++(?= )",
    "n_short_words": r" \p{L}{1,3}+[.,;:]?+(?= )",
}


@dataclass(frozen=True)
class LabelModel:
    """Label model parameters: the fraction of good documents and each rule's per-class accuracy."""

    share_good: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    @property
    def prior_log_odds(self) -> float:
        """The prior log-odds that a document is good."""
        return log(self.share_good / (1 - self.share_good))

    @property
    def evidence(self) -> list[dict[int, float]]:
        """The log-likelihood ratio of each possible vote, per rule."""
        return [
            {
                BAD: log((1 - good_acc) / bad_acc),
                ABSTAIN: 0.0,
                GOOD: log(good_acc / (1 - bad_acc)),
            }
            for good_acc, bad_acc in zip(self.accuracy_on_good, self.accuracy_on_bad)
        ]

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        log_odds = lit(self.prior_log_odds)
        for index, weights in enumerate(self.evidence):
            vote = votes[index]
            log_odds += (
                when(vote == GOOD, weights[GOOD])
                .when(vote == BAD, weights[BAD])
                .otherwise(0.0)
            )
        return 1 / (1 + F.exp(-log_odds))


def text_signals(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and the text statistics available to rules.

    In addition to the regex match counts, these are ``n_words``, ``word_chars``, ``n_lines`` (non-blank lines),
    ``n_dup_lines`` (those that duplicate an earlier line), ``n_ended_lines`` (those with terminal punctuation)
    and ``n_repeat_words`` (words covered by a trigram that occurs more than once in the text).
    """
    lines = F.filter(
        split(null_to_empty("text"), "\n"),
        lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]"),
    )
    parsed_df = with_columns_once(
        docs.select("doc_id", "text"), words=extract_words("text"), lines=lines
    )
    non_lowercase = array_join(
        regexp_extract_all(null_to_empty("text"), lit(f"[^a-z{WHITESPACE_CHARS}]+"), 0),
        " ",
    )
    parsed_df = with_columns_once(
        parsed_df,
        spaced=concat_ws(" ", lit(""), "words", lit("")),
        unusual=non_lowercase,
    )
    punctuated_lines = F.filter(
        "lines", lambda line: right(btrim(line, lit(" \t\r")), lit(1)).isin(*'.!?"”»。')
    )
    signals = {
        "n_words": size("words"),
        "word_chars": length("spaced") - size("words") - 1,
        **{
            name: regexp_count("unusual", lit(pattern))
            for name, pattern in CHARACTER_SIGNALS.items()
        },
        **{
            name: regexp_count("spaced", lit(pattern))
            for name, pattern in WORD_SIGNALS.items()
        },
        "n_lines": size("lines"),
        "n_ended_lines": size(punctuated_lines),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
    }
    return parsed_df.select(
        "doc_id",
        *[signal.cast("bigint").alias(name) for name, signal in signals.items()],
    )


def apply_voting_rules(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Compute ``text_signals`` and add a ``votes`` array with one vote per rule."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give between 1 and {MAX_RULES} rules")
    return checkpoint(text_signals(docs)).withColumn(
        "votes", array(*[rule.vote() for rule in rules])
    )


def fit_label_model(
    votes_df: DataFrame, n_rules: int, iterations: int = 100
) -> LabelModel:
    """Estimate rule accuracies by running EM on the ``votes`` of all documents."""
    pattern_counts = {
        tuple(votes): n
        for votes, n in sorted(votes_df.groupBy("votes").count().collect())
    }
    model = LabelModel(
        PRIOR_SHARE_GOOD,
        (PRIOR_ACCURACY_ON_GOOD,) * n_rules,
        (PRIOR_ACCURACY_ON_BAD,) * n_rules,
    )
    for _ in range(iterations):
        model = _em_step(model, pattern_counts)
    return model


def assess_quality(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return each row's signals and votes, plus ``quality_probability``, ``base_failed`` and ``kept``.

    A document is kept if it does not match ``BASE_FAILURE_CONDITION`` and its probability of being good is at
    least ``min_probability``. Null or empty text has zero counts and is not kept. Long text is not truncated.
    Every row is scored, including rows with a null or duplicate id. Other columns are ignored, and empty input
    produces an empty result.
    """
    votes_df = apply_voting_rules(docs, rules)
    probability = fit_label_model(votes_df, len(rules)).posterior(col("votes"))
    scored_df = votes_df.withColumns(
        {
            "quality_probability": probability,
            "base_failed": expr(BASE_FAILURE_CONDITION),
        }
    )
    return scored_df.withColumn(
        "kept", ~col("base_failed") & (col("quality_probability") >= min_probability)
    )


def filter_quality_documents(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the documents that pass ``assess_quality``, preserving all columns.

    Rows with a null id are dropped. Rows are deduplicated by id, keeping the one whose text sorts last.
    """
    docs = deduplicate_by_key(docs)
    passed_df = assess_quality(docs, rules, min_probability).where("kept")
    return join_summary(docs, passed_df.select("doc_id"), ["doc_id"], "left_semi")


def _count_repeated_words(words: Column, width: int = 3) -> Column:
    """Count the words covered by an n-gram of ``width`` words that occurs more than once.

    Sorting makes duplicate n-grams adjacent, which keeps the cost at O(n log n) for long texts. Integers sort
    much faster than strings, so each n-gram is first packed into a 32-bit hash followed by its start offset.
    Only n-grams with matching hashes are then sorted by their text.
    """
    offset_mask = 2**32 - 1

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(width)]

    def find_duplicates(items: Column, key_fn: Callable[[Column], Column]) -> Column:
        def filter_adjacent_duplicates(sorted_items: Column) -> Column:
            def is_duplicate(item: Column, index: Column) -> Column:
                return (key_fn(item) == key_fn(get(sorted_items, index - 1))) | (
                    key_fn(item) == key_fn(get(sorted_items, index + 1))
                )

            return F.filter(sorted_items, is_duplicate)

        return let(sort_array(items), filter_adjacent_duplicates)

    def pack_ngram(_: Column, start: Column) -> Column:
        return xxhash64(*ngram_at(start)).bitwiseAND(~offset_mask) + start

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(offset_mask).cast("int")
        return struct(
            concat_ws(" ", *ngram_at(start)).alias("words"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, index: least(get(starts, index + 1) - start, lit(width)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    packed_ngrams = transform(
        F.slice(words, 1, greatest(size(words) - width + 1, lit(0))), pack_ngram
    )
    candidates = transform(
        find_duplicates(packed_ngrams, lambda packed: packed.bitwiseAND(~offset_mask)),
        unpack_ngram,
    )
    return let(
        sort_array(
            find_duplicates(candidates, lambda candidate: candidate["words"])["start"]
        ),
        count_covered_words,
    )


def _em_step(
    model: LabelModel, pattern_counts: Mapping[tuple[int, ...], int]
) -> LabelModel:
    """Run one EM iteration: compute expected class counts per vote pattern, then re-estimate the parameters."""
    rule_weights = model.evidence
    good_counts = {}
    bad_counts = {}
    for votes, n in pattern_counts.items():
        log_odds = model.prior_log_odds + sum(
            weights[vote] for weights, vote in zip(rule_weights, votes)
        )
        good_counts[votes] = n / (1 + exp(-log_odds))
        bad_counts[votes] = n - good_counts[votes]

    def estimate_accuracies(
        class_counts: dict, correct_vote: int, prior: float, bounds: tuple[float, float]
    ) -> tuple[float, ...]:
        estimates = []
        for rule_index in range(len(rule_weights)):
            n_correct = sum(
                n
                for votes, n in class_counts.items()
                if votes[rule_index] == correct_vote
            )
            n_votes = sum(
                n for votes, n in class_counts.items() if votes[rule_index] != ABSTAIN
            )
            estimates.append(
                min(
                    max(_smoothed_rate(n_correct, n_votes, prior), bounds[0]), bounds[1]
                )
            )
        return tuple(estimates)

    return LabelModel(
        _smoothed_rate(
            sum(good_counts.values()), sum(pattern_counts.values()), PRIOR_SHARE_GOOD
        ),
        estimate_accuracies(
            good_counts, GOOD, PRIOR_ACCURACY_ON_GOOD, ACCURACY_BOUNDS_ON_GOOD
        ),
        estimate_accuracies(
            bad_counts, BAD, PRIOR_ACCURACY_ON_BAD, ACCURACY_BOUNDS_ON_BAD
        ),
    )


def _smoothed_rate(successes: float, trials: float, prior: float) -> float:
    return (successes + PRIOR_DOCUMENTS * prior) / (trials + PRIOR_DOCUMENTS)
