"""Text features of reviews: tokens, the term dictionary, bags of words and discriminative terms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    get,
    inline,
    isnotnull,
    lower,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from reviewlens.execution import fits_broadcast, materialize, repartition_small_input
from reviewlens.functions import text
from reviewlens.functions.evaluation import evaluate_once
from reviewlens.operators.joins import join_lookup
from reviewlens.operators.ordering import add_row_numbers, top_per_key
from reviewlens.operators.staging import get_place_banks, stage_reviews

# Maximum number of the most frequent terms to broadcast. They cover nearly all tokens.
MAX_COMMON_TERMS = 2**18
# Smoothing prior: each term is scored as if it had this many extra reviews at the baseline rating.
_PRIOR_REVIEW_COUNT = 20


def tokenized(reviews: DataFrame) -> DataFrame:
    """Return each review's trimmed comment, ``is_blank`` flag and tokens."""
    return repartition_small_input(reviews).select(
        "id",
        text.strip("commentaire").alias("stripped"),
        text.is_blank("commentaire").alias("is_blank"),
        text.tokens("commentaire").alias("tokens"),
    )


def dictionary(reviews: DataFrame) -> DataFrame:
    """Return each term's corpus and document frequencies and a 0-based id, most frequent first."""
    documents = reviews.select(
        evaluate_once(text.tokens("commentaire")).alias("tokens")
    )
    # Append each review's distinct tokens to its tokens so that one aggregation gives both counts.
    exploded_terms = posexplode(concat("tokens", array_distinct("tokens"))).alias(
        "position", "term"
    )
    occurrences = documents.withColumn("n_tokens", size("tokens")).select(
        "n_tokens", exploded_terms
    )
    term_counts = occurrences.groupBy("term").agg(
        count_if(col("position") < col("n_tokens")).alias("n_occurrences"),
        count_if(col("position") >= col("n_tokens")).alias("n_reviews"),
    )
    indexed_terms = add_row_numbers(
        term_counts, [desc("n_occurrences"), "term"], "term_id"
    )
    return indexed_terms.select("term", "term_id", "n_occurrences", "n_reviews")


def count_review_terms(reviews: DataFrame) -> DataFrame:
    """Count each ``term`` per review, run-length encoding the sorted tokens to avoid a shuffle."""
    terms, starts = col("terms"), col("starts")
    run_starts = transform(
        terms, lambda term, i: when(~term.eqNullSafe(get(terms, i - 1)), i)
    )
    runs = transform(
        starts,
        lambda start, i: struct(
            get(terms, start).alias("term"),
            (coalesce(get(starts, i + 1), size(terms)) - start).alias("n"),
        ),
    )
    return (
        repartition_small_input(reviews)
        .select(
            "id", evaluate_once(sort_array(text.tokens("commentaire"))).alias("terms")
        )
        .withColumn("starts", array_compact(run_starts))
        .select("id", inline(runs))
    )


def build_bags_of_words(
    reviews: DataFrame, vocabulary: DataFrame, common_terms: int = MAX_COMMON_TERMS
) -> DataFrame:
    """Return each review's term counts by ``term_id``, for the terms in a `dictionary`.

    If the dictionary is too large to broadcast, only rows with rare terms are shuffled.
    """
    term_counts = count_review_terms(reviews)
    term_ids = vocabulary.select("term", "term_id")
    if fits_broadcast(term_ids):
        return term_counts.join(broadcast(term_ids), "term").select(
            "id", "term_id", "n"
        )
    common_term_ids = broadcast(term_ids.filter(col("term_id") < common_terms))
    rare_counts = materialize(term_counts.join(common_term_ids, "term", "left_anti"))
    bags = term_counts.join(common_term_ids, "term").unionByName(
        join_lookup(rare_counts, term_ids, "term", "inner")
    )
    return bags.select("id", "term_id", "n")


def find_complaint_terms(
    enriched_reviews: DataFrame, branches: DataFrame, top_n: int = 10
) -> DataFrame:
    """Rank each bank's terms by their smoothed ratio of staged reviews below to above three stars."""
    reviews = stage_reviews(
        enriched_reviews, "banque_id", "note", "commentaire"
    ).filter("note <> 3")
    reviews_with_bank = join_lookup(
        reviews,
        get_place_banks(branches),
        "banque_id",
        "inner",
        profile=enriched_reviews,
    )
    n_low = count_if(col("note") < 3)
    n_high = count_if(col("note") > 3)
    term_stats = (
        reviews_with_bank.withColumn(
            "term", explode(array_distinct(text.tokens("commentaire")))
        )
        .groupBy("bank_name", "term")
        .agg(n_low.alias("n_low"), n_high.alias("n_high"))
        .filter(col("n_low") > 0)
        .withColumn("ratio", (col("n_low") + 1) / (col("n_high") + 1))
    )
    ranked = top_per_key(
        term_stats, ["bank_name"], [desc("ratio"), desc("n_low"), "term"], top_n
    )
    return ranked.select("bank_name", "rank", "term", "n_low", "n_high", "ratio")


def find_lexicon_candidates(
    reviews: DataFrame, lexicon: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return the out-of-lexicon terms with the largest absolute lift, per lexicon language.

    ``lift`` is the mean rating of the reviews containing a term minus the language's mean rating,
    shrunk towards zero for terms with few reviews. Terms are normalized as in sentiment scoring,
    so they can be added to the lexicon unchanged.
    """
    rated_reviews = reviews.filter(isnotnull("note")).withColumnRenamed(
        "langue", "lang"
    )
    normalized_words = transform(text.extract_raw_words("commentaire"), lower)
    # Words are never empty, so the empty string is a safe sentinel for the per-language total.
    review_terms = array_append(array_distinct(normalized_words), "")
    by_term = rated_reviews.withColumn("term", explode(review_terms)).groupBy(
        "lang", "term"
    )
    term_stats = materialize(
        by_term.agg(count("*").alias("n_reviews"), avg("note").alias("avg_rating"))
    )
    language_stats = term_stats.filter("term = ''").join(lexicon, "lang", "left_semi")
    baselines = language_stats.select("lang", col("avg_rating").alias("baseline"))
    candidates = term_stats.filter("term <> ''").join(
        lexicon, ["lang", "term"], "left_anti"
    )

    shrinkage_factor = col("n_reviews") / (col("n_reviews") + _PRIOR_REVIEW_COUNT)
    lift = (col("avg_rating") - col("baseline")) * shrinkage_factor
    scored = join_lookup(candidates, baselines, "lang", "inner").withColumn(
        "lift", lift
    )
    ranked = top_per_key(scored, ["lang"], [F.abs("lift").desc(), "term"], top_n)
    return ranked.select("lang", "rank", "term", "n_reviews", "avg_rating", "lift")
