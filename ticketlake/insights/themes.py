"""Extract recurring themes from ticket descriptions.

A description typically contains a symptom plus boilerplate ("URGENT", "depuis ce matin"). Both recur, so
frequency alone cannot separate them, but only the symptom is predictive of the root cause. A theme is
therefore a phrase whose distribution over root-cause families differs from the overall distribution. Each
family has several such phrases, so themes are finer-grained than families. No stop-word list is needed.

Tickets without a family are treated as a separate family, so new, unclassified faults are also detected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    array_position,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    log,
    lower,
    md5,
    min_by,
    nullif,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ticketlake.operators.execution import (
    checkpoint,
    repartition_if_small,
    with_columns_once,
)
from ticketlake.operators.joins import join_summary
from ticketlake.operators.ordering import top_per_group
from ticketlake.operators.reshape import union_all
from ticketlake.schema import TICKET_KEY

MIN_THEME_TICKETS = 5

_CLAUSE_BREAK = r"[.,;:!?()\[\]\r\n]+|\s-\s"
_WORD = r"\p{L}[\p{L}\p{M}'’-]*"


def ticket_themes(
    tickets: DataFrame, min_tickets: int = MIN_THEME_TICKETS
) -> DataFrame:
    """Return the highest-scoring ``theme`` and its ``main_family`` for each ticket that has a theme.

    Phrases are mined from deduplicated clauses, which are far fewer than tickets.
    """
    clause = explode(_split_clauses(col("description"))).alias("clause")
    family = nullif("famille_probleme", lit("")).alias("family")
    descriptions = tickets.select(TICKET_KEY, "client", "description", family)
    ticket_clauses = checkpoint(
        repartition_if_small(descriptions)
        .select("*", clause)
        .drop("description")
        .where("clause LIKE '% %'")
    )
    phrases = _mine_frequent_phrases(
        ticket_clauses.groupBy("clause").count(), min_tickets
    )
    phrase_counts = join_summary(
        phrases,
        ticket_clauses.groupBy(_clause_id().alias("clause_id"), "family").count(),
        ["clause_id"],
    )
    themes = _select_themes(phrase_counts, descriptions, min_tickets)
    best_per_clause = (
        join_summary(phrases, themes, ["phrase"], "inner")
        .groupBy("clause_id")
        .agg(F.max("best").alias("best"))
    )
    candidates = join_summary(
        ticket_clauses.withColumn("clause_id", _clause_id()),
        best_per_clause,
        ["clause_id"],
        "inner",
    )
    best_per_ticket = candidates.groupBy(TICKET_KEY, "client").agg(
        F.max("best").alias("best")
    )
    return best_per_ticket.select(
        TICKET_KEY, "client", "best.theme", "best.main_family"
    )


def client_themes(
    tickets: DataFrame, k: int = 10, min_tickets: int = MIN_THEME_TICKETS
) -> DataFrame:
    """Return each client's ``k`` most frequent themes, with their rank (``position``) and ticket count."""
    themes = ticket_themes(tickets, min_tickets).where(col("client").isNotNull())
    counts = themes.groupBy("client", "theme", "main_family").agg(
        count("*").alias("n_tickets")
    )
    ranked = top_per_group(counts, ["client"], [desc("n_tickets"), "theme"], k)
    return ranked.select("client", "position", "theme", "main_family", "n_tickets")


def _split_clauses(text: Column) -> Column:
    """Split text into distinct lowercase clauses, keeping only words because numbers vary between alarms."""

    def normalize_clause(clause: Column) -> Column:
        return array_join(regexp_extract_all(clause, lit(_WORD), 0), " ")

    return array_distinct(
        transform(split(lower(text), _CLAUSE_BREAK), normalize_clause)
    )


def _clause_id() -> Column:
    """Hash the clause into a compact join key, so long clauses are not repeated on every phrase row."""
    return md5("clause")


def _mine_frequent_phrases(clauses: DataFrame, min_tickets: int) -> DataFrame:
    """Return each ``clause_id`` with every ``phrase`` in it, of any length, whose support is at least ``min_tickets``.

    Each phrase starts as a bigram at its first position in a clause and is extended only while it stays frequent.
    Each iteration also appends the words that follow all of its occurrences, so long phrases need few iterations.
    """
    words = split("clause", " ").alias("words")
    clauses = checkpoint(
        clauses.select(_clause_id().alias("clause_id"), words, "count")
    )
    positions = clauses.withColumn(
        "start", explode(sequence(lit(1), size("words") - 1))
    )
    bigrams = positions.groupBy(
        "clause_id", xxhash64(F.slice("words", "start", 2))
    ).agg(F.min("start").alias("start"))
    candidates = bigrams.withColumn("n_words", lit(2))
    results = []
    while not results or not candidates.isEmpty():
        results.append(checkpoint(_extend_phrases(candidates, clauses, min_tickets)))
        candidates = (
            results[-1]
            .where("words_left > 0")
            .withColumn("n_words", col("n_words") + 1)
        )
    return union_all(results)


def _extend_phrases(
    candidates: DataFrame, clauses: DataFrame, min_tickets: int
) -> DataFrame:
    """Keep frequent candidates and extend each, up to twice its length, with the words that follow all occurrences."""
    per_clause = candidates.groupBy("clause_id").agg(
        collect_list(struct("start", "n_words")).alias("places")
    )
    occurrences = (
        clauses.join(per_clause, "clause_id")
        .select("*", inline("places"))
        .selectExpr(
            "clause_id",
            "count",
            "start",
            "n_words",
            "size(words) - start - n_words + 1 AS words_left",
            "array_join(slice(words, start, n_words), ' ') AS phrase",
            "slice(words, start + n_words, n_words) AS ahead",
        )
    )
    support = occurrences.groupBy("phrase").agg(
        F.sum("count").alias("n"),
        F.min("ahead").alias("least"),
        F.max("ahead").alias("greatest"),
    )
    word_matches = array_append(
        zip_with("least", "greatest", lambda x, y: x.eqNullSafe(y)), False
    )
    common_prefix = F.slice("least", 1, array_position(word_matches, False) - 1)
    frequent = with_columns_once(
        support.where(col("n") >= min_tickets), common=common_prefix
    ).select("phrase", "common")
    return join_summary(occurrences, frequent, ["phrase"], "inner").selectExpr(
        "clause_id",
        "start",
        "n_words + size(common) AS n_words",
        "words_left - size(common) AS words_left",
        "concat_ws(' ', phrase, common) AS phrase",
    )


def _select_themes(
    phrase_counts: DataFrame, tickets: DataFrame, min_tickets: int
) -> DataFrame:
    """Return the phrases that qualify as themes, each with a ``best`` struct that sorts by ``strength``.

    A phrase's ``evidence`` is the log-likelihood ratio of its family distribution against the prior, minus one
    per observed family to correct for chance. Weighting by phrase length ranks a complete symptom above its
    fragments. A phrase is only discarded as boilerplate if it has enough classified tickets.
    """
    family_sizes = tickets.groupBy("family").agg(count("*").alias("family_size"))
    priors = family_sizes.withColumn(
        "prior", col("family_size") / family_sizes.agg(F.sum("family_size")).scalar()
    )
    family_distribution = phrase_counts.groupBy("phrase", "n_words", "family").agg(
        F.sum("count").alias("n")
    )
    n = col("n")
    total = F.sum("n")
    is_unclassified = col("family").isNull()
    scored = (
        join_summary(family_distribution, priors, ["family"])
        .groupBy("phrase", "n_words")
        .agg(
            total.alias("total"),
            F.sum(when(is_unclassified, 0).otherwise(n)).alias("n_classified"),
            (F.sum(n * log(n / col("prior"))) - total * log(total) - count("*")).alias(
                "evidence"
            ),
            min_by("family", struct(is_unclassified, -n, "family")).alias(
                "main_family"
            ),
        )
    )
    # Cast to float so that rounding errors, which depend on summation order, do not affect tie-breaking.
    strength = expr("float(greatest(evidence, 0) * n_words) AS strength")
    sort_key = struct(
        strength,
        expr("total * n_words AS coverage"),
        col("phrase").alias("theme"),
        "main_family",
    )
    themes = scored.where((col("evidence") > 0) | (col("n_classified") < min_tickets))
    return themes.select("phrase", sort_key.alias("best"))
