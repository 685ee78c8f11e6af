"""Term counts, TF-IDF weights, top terms and lexicon sentiment. Sparse vectors are rows of (id, term, weight)."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.execution import as_table
from tallyloom.functions.columns import ColumnLike, literal_map
from tallyloom.functions.numbers import ratio_or_zero
from tallyloom.functions.tokens import lemmatize, tokenize_letters
from tallyloom.functions.vectors import total
from tallyloom.operators.ordering import top_k

# VADER constants (Hutto and Gilbert, 2014): the negation multiplier and the compound score's damping term.
NEGATION_FACTOR = -0.74
COMPOUND_DAMPING = 15
# Number of most frequent terms to broadcast. In natural language text they cover most postings.
COMMON_TERMS = 1 << 17


def term_counts(df: DataFrame, keys: Sequence[str], tokens: ColumnLike) -> DataFrame:
    """Return one ``term, tf`` row per document and distinct token. Counting within each row avoids a shuffle."""
    terms, ends = F.col("_terms"), F.col("_ends")
    positions = F.sequence(F.lit(0), F.size(terms))
    run_ends = F.filter(
        positions, lambda i: ~F.get(terms, i - 1).eqNullSafe(F.get(terms, i))
    )
    runs = F.transform(
        F.slice(ends, 2, F.size(ends)),
        lambda end, i: F.struct(terms[end - 1], end - ends[i]),
    )
    return (
        df.select(*keys, F.sort_array(tokens).alias("_terms"))
        .withColumn("_ends", run_ends)
        .select(*keys, F.inline(runs).alias("term", "tf"))
        .withColumn("tf", F.col("tf").cast("bigint"))
    )


def with_base_forms(
    df: DataFrame, key: str, tokens: str, lemmas: Mapping[str, str] | DataFrame
) -> DataFrame:
    """Lemmatize the ``tokens`` of each row, leaving unlisted words unchanged. ``key`` must be unique.

    Pass a small dictionary as a mapping, which needs no shuffle, or a large one as a table (word, lemma). If a word has
    several lemmas, the first in sort order is used. Only tokens found in the table are aggregated back per row.
    """
    if not isinstance(lemmas, DataFrame):
        return df.withColumn(tokens, lemmatize(tokens, lemmas))
    dictionary = as_table(lemmas.groupBy("word").agg(F.min("lemma").alias("lemma")))
    matched_words = df.select(
        key, F.explode(F.array_distinct(tokens)).alias("word")
    ).join(dictionary, "word")
    lemma_maps = matched_words.groupBy(key).agg(
        F.map_from_entries(F.collect_set(F.struct("word", "lemma"))).alias("_lemmas")
    )
    lemmatized = F.transform(
        tokens, lambda token: F.coalesce(F.col("_lemmas")[token], token)
    )
    return (
        df.join(lemma_maps, key, "left")
        .withColumn(tokens, lemmatized)
        .select(df.columns)
    )


def inverse_document_frequency(df: Column, n_documents: int, smooth: bool) -> Column:
    """Return ln(N / df), or ln((1 + N) / (1 + df)) + 1 if ``smooth``."""
    return F.ln((1 + n_documents) / (1 + df)) + 1 if smooth else F.ln(n_documents / df)


def vocabulary(counts: DataFrame, n_documents: int, smooth: bool = False) -> DataFrame:
    """Return each ``term`` with its document frequency ``df`` and its ``idf``."""
    doc_freq = F.count("*")
    return counts.groupBy("term").agg(
        doc_freq.alias("df"),
        inverse_document_frequency(doc_freq, n_documents, smooth).alias("idf"),
    )


def tf_idf(counts: DataFrame, terms: DataFrame) -> DataFrame:
    """Add the TF-IDF ``weight`` using the stored vocabulary ``terms``, dropping out-of-vocabulary terms.

    Common terms use a broadcast join, so only the counts of rare terms are shuffled. ``counts`` may be read twice.
    """
    if terms.count() <= COMMON_TERMS:
        joined = counts.join(F.broadcast(terms), "term")
    else:
        common_terms = F.broadcast(
            as_table(terms.orderBy("idf", "term").limit(COMMON_TERMS))
        )
        rare_counts = as_table(
            counts.join(common_terms, "term", "left_anti").join(terms, "term")
        )
        joined = counts.join(common_terms, "term").unionByName(rare_counts)
    return joined.withColumn("weight", F.col("tf") * F.col("idf")).drop("idf")


def l2_normalize(vectors: DataFrame, key: str, feature: str = "term") -> DataFrame:
    """Scale each vector's ``weight`` to unit L2 norm. Summing in feature order keeps equal vectors exactly equal."""
    window = (
        Window.partitionBy(key)
        .orderBy(feature)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    norm = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(window))
    return vectors.withColumn("weight", ratio_or_zero("weight", norm))


def top_terms(
    terms: DataFrame, k: int, by: Sequence[str], amount: ColumnLike
) -> DataFrame:
    """Return the ``k`` terms with the highest total ``amount`` in each group: ``rank, term, n``."""
    totals = terms.groupBy(*by, "term").agg(F.sum(amount).alias("n"))
    return top_k(totals, k, [F.desc("n"), "term"], by).select(*by, "rank", "term", "n")


def _with_valences(
    tokenized: DataFrame, text: str, lexicon: Mapping[str, float] | DataFrame
) -> DataFrame:
    """Add ``_hits``: the position ``at`` and the ``valence`` of each word in ``_words`` found in the lexicon."""
    if isinstance(lexicon, DataFrame):
        texts = tokenized.withColumn("_text", F.sha2(text, 256))
        words = texts.select("_text", F.posexplode("_words").alias("at", "word"))
        hits = (
            words.join(lexicon, "word")
            .groupBy("_text")
            .agg(F.collect_set(F.struct("at", "valence")).alias("_hits"))
        )
        return texts.join(as_table(hits), "_text", "left").withColumn(
            "_hits", F.coalesce("_hits", F.array())
        )

    valences = literal_map(lexicon, "double")

    def lookup_valence(word: Column, position: Column) -> Column:
        return F.when(
            word.isin(*lexicon),
            F.struct(position.alias("at"), valences[word].alias("valence")),
        )

    return tokenized.withColumn(
        "_hits", F.array_compact(F.transform("_words", lookup_valence))
    )


def score_sentiment(
    df: DataFrame,
    text: str,
    lexicon: Mapping[str, float] | DataFrame,
    negations: Collection[str],
) -> DataFrame:
    """Replace ``text`` with its ``neg, neu, pos`` proportions and its ``compound`` score.

    Pass a small lexicon as a mapping, which needs no shuffle, or a large one as a table (word, valence).
    """

    def apply_negation(hit: Column) -> Column:
        return hit["valence"] * F.when(
            F.get("_words", hit["at"] - 1).isin(*negations), NEGATION_FACTOR
        ).otherwise(1.0)

    def sum_intensity(sign: int) -> Column:
        return total(
            F.transform(
                "_values", lambda v: F.when(sign * v > 0, sign * v + 1).otherwise(0.0)
            )
        )

    raw_scores = {
        "neg": sum_intensity(-1),
        "neu": F.size("_words") - F.size("_values"),
        "pos": sum_intensity(1),
    }
    proportions = [
        ratio_or_zero(polarity, sum(map(F.col, raw_scores))).alias(polarity)
        for polarity in raw_scores
    ]
    compound = ratio_or_zero(
        "_sum", F.sqrt(F.col("_sum") ** 2 + COMPOUND_DAMPING)
    ).alias("compound")
    return (
        _with_valences(df.withColumn("_words", tokenize_letters(text)), text, lexicon)
        .withColumn(
            "_values", F.filter(F.transform("_hits", apply_negation), lambda v: v != 0)
        )
        .withColumns({**raw_scores, "_sum": F.round(total("_values"), 2)})
        .select(*df.drop(text).columns, *proportions, compound)
    )
