"""Entity resolution for customer records, based on names, ids and emails.

Name comparison ignores case, accents, punctuation and word order. There are three kinds of candidate link:

- a shared id or email, with names that differ by at most one typo per word;
- an exact name match;
- names that differ by one typo.

Each link is scored by comparing the expected number of true duplicates per person with the expected number of
chance matches. Only links that are more likely true than false are clustered, so common names don't cause chaining.
Links are generated from shared keys, so there are no pairwise comparisons and no candidates need to be dropped.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.fields import normalize_email
from tallyhouse.functions.names import name_words, typo_patterns
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.lookup import salted_lookup_join
from tallyhouse.plans.cleaning import parse_fields
from tallyhouse.schema import CUSTOMERS
from tallyhouse.session import checkpoint

# Expected number of duplicate records per person for each kind of link.
CONTACT_MATCH_PRIOR = 1.0
NAME_MATCH_PRIOR = 0.1

# Possible edits per letter: 1 deletion, 1 transposition, 25 substitutions and 26 insertions.
TYPOS_PER_LETTER = 53
# Effective alphabet size. It is small because real names are often similar, like Maria, Mario and Marta.
CHOICES_PER_LETTER = 4

MIN_CONFIDENCE = 0.5


def match_similar_customers(
    customers: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return the records linked to another record with a confidence of at least `min_confidence`.

    `person_id` is the lowest `line_no` in the cluster, and each record is compared with that first record.
    `confidence` is the highest score among the record's links.
    """
    parsed = parse_fields(
        customers.select("line_no", *CUSTOMERS.fields), CUSTOMERS.fields
    )
    normalized = parsed.withColumn(
        "name", F.array_join(name_words(F.col("customer_name")), " ")
    )
    records = checkpoint(normalized).filter(F.col("name") != "")
    links = _find_accepted_links(records, min_confidence)

    clusters = connected_components(links.select("line_no", "first_line")).toDF(
        "line_no", "person_id"
    )
    best_scores = (
        links.groupBy("line_no")
        .agg(F.max("confidence").alias("confidence"))
        .join(clusters, "line_no", "left")
    )
    linked = checkpoint(
        records.join(best_scores, "line_no").withColumn(
            "person_id", F.coalesce("person_id", "line_no")
        )
    )
    first_records = linked.groupBy("person_id").agg(
        F.min_by(F.struct(*CUSTOMERS.fields, "name"), "line_no").alias("first"),
        F.count("*").alias("person_records"),
    )

    first = F.col("first")
    same_email = normalize_email(F.col("customer_email")) == normalize_email(
        first["customer_email"]
    )
    return salted_lookup_join(
        linked, first_records, ["person_id"], spread_by="line_no"
    ).select(
        "line_no",
        *CUSTOMERS.fields,
        "person_id",
        first["customer_name"].alias("person_name"),
        "person_records",
        _similarity(F.col("name"), first["name"]).alias("name_similarity"),
        (F.col("customer_id") == first["customer_id"])
        .eqNullSafe(True)
        .alias("same_id"),
        same_email.eqNullSafe(True).alias("same_email"),
        "confidence",
    )


def _find_accepted_links(records: DataFrame, min_confidence: float) -> DataFrame:
    """Link each record to the `first_line` of its accepted match groups of two or more, with a `confidence` score."""
    record_count = records.count()
    name_counts = checkpoint(records.groupBy("name").count())
    vocabulary = _build_vocabulary(name_counts)

    contact_matches = checkpoint(
        _score_contact_groups(records, vocabulary, record_count)
    )
    is_accepted = F.col("confidence") >= min_confidence
    name_groups = _score_name_groups(
        name_counts, vocabulary, record_count, _estimate_typo_rate(contact_matches)
    ).filter(is_accepted)
    groups_by_name = name_groups.groupBy("name").agg(
        F.collect_list(F.struct("group", "confidence")).alias("groups")
    )
    name_matches = salted_lookup_join(
        records, groups_by_name, ["name"], spread_by="line_no", how="inner"
    ).select("line_no", F.inline("groups"))

    members = checkpoint(name_matches).unionByName(
        contact_matches.filter(is_accepted).drop("name")
    )
    groups = members.groupBy("group").agg(
        F.min("line_no").alias("first_line"), F.count("*").alias("size")
    )
    return checkpoint(
        salted_lookup_join(
            members,
            groups.filter(F.col("size") > 1),
            ["group"],
            spread_by="line_no",
            how="inner",
        )
    )


def _estimate_typo_rate(contact_matches: DataFrame) -> float:
    """Estimate the fraction of duplicates that introduce a new spelling, using records matched by id or email.

    Returns 0.5 if there are no such duplicates.
    """
    groups = (
        contact_matches.filter(F.col("confidence") >= MIN_CONFIDENCE)
        .groupBy("group", "name")
        .count()
        .groupBy("group")
    )
    duplicate_stats = groups.agg(
        (F.count("*") - 1).alias("spellings"), (F.sum("count") - 1).alias("records")
    )
    variant_count, duplicate_count = duplicate_stats.agg(
        F.zeroifnull(F.sum("spellings")), F.zeroifnull(F.sum("records"))
    ).first()
    return (variant_count + 1) / (duplicate_count + 2)


def _score_name_groups(
    name_counts: DataFrame, vocabulary: DataFrame, record_count: int, typo_rate: float
) -> DataFrame:
    """Return the `group` and `confidence` of each name's exact and single-typo matches."""
    words = checkpoint(_explode_name_words(name_counts, vocabulary))
    name_frequencies = words.groupBy("name").agg(
        F.product(_background_frequency(F.col("bearers"), record_count)).alias("share")
    )
    exact_matches = name_frequencies.select(
        "name",
        _group_hash("name", "name"),
        _confidence(NAME_MATCH_PRIOR, max(record_count - 2, 0) * F.col("share")),
    )

    other_words = F.array_join(F.array_remove(F.split("name", " "), F.col("word")), " ")
    variants = words.withColumn("pattern", F.explode("patterns")).select(
        "name",
        "count",
        "word",
        "uses",
        "bearers",
        _group_hash("typo", other_words, "pattern"),
    )
    # Names are distinct, so each window partition is bounded by the alphabet size.
    group_window = Window.partitionBy("group")
    canonical_word = F.max_by(
        "word", F.struct("uses", "count", -F.length("word"), "word")
    ).over(group_window)
    variants = variants.withColumns(
        {"names": F.count("*").over(group_window), "usual": canonical_word}
    ).filter(F.col("names") > 1)
    variants = checkpoint(variants.join(name_frequencies, "name"))
    return exact_matches.union(
        _score_typo_groups(
            variants, record_count, typo_rate, _estimate_unseen_word_rate(vocabulary)
        )
    )


def _score_typo_groups(
    variants: DataFrame, record_count: int, typo_rate: float, unseen_word_rate: float
) -> DataFrame:
    """Score each name as a typo of its group's canonical (`usual`) spelling, which gets the group's highest score.

    In a chance match, a different person shares the other words and either makes the same typo or really has the
    variant in their name. The latter probability is based on the word's frequency or, if typos can explain all its
    occurrences, on the probability of an unseen word having that exact spelling.
    """
    is_variant = F.col("word") != F.col("usual")
    typo_candidates = (
        variants.filter(is_variant).select("word", "name", "count").distinct()
    )
    typo_counts = typo_candidates.groupBy("word").agg(F.sum("count").alias("explained"))

    word_length = F.greatest(F.length("word"), F.length("usual"))
    typo_prob = typo_rate / (TYPOS_PER_LETTER * word_length)
    unseen_word_prob = unseen_word_rate * F.pow(CHOICES_PER_LETTER, -word_length)
    real_word_prob = unseen_word_prob + F.when(
        F.col("uses") > F.col("explained"), F.col("uses") / max(record_count, 1)
    ).otherwise(0)
    expected_same_name = max(record_count - 1, 1) * F.col("share")
    chance_matches = expected_same_name * (
        typo_prob
        + real_word_prob / _background_frequency(F.col("bearers"), record_count)
    )
    scored = salted_lookup_join(
        variants, typo_counts, ["word"], spread_by="name"
    ).withColumn(
        "own",
        F.when(is_variant, _confidence(NAME_MATCH_PRIOR * typo_prob, chance_matches)),
    )
    best_score = F.max("own").over(Window.partitionBy("group"))
    return scored.select(
        "name", "group", F.coalesce("own", best_score).alias("confidence")
    )


def _estimate_unseen_word_rate(vocabulary: DataFrame) -> float:
    """Return the Good-Turing estimate of the probability that a word in a name appears in no other record."""
    singleton_count, total_occurrences = vocabulary.agg(
        F.count_if(F.col("uses") == 1), F.zeroifnull(F.sum("uses"))
    ).first()
    return (singleton_count + 1) / (total_occurrences + 1)


def _score_contact_groups(
    records: DataFrame, vocabulary: DataFrame, record_count: int
) -> DataFrame:
    """Return each record's `name`, match `group` and `confidence` for both its id and its email.

    The more accounts share a contact (e.g. a placeholder email), the rarer a name must be to count as a match.
    """
    contact_keys = F.array(
        F.nullif("customer_id", F.lit("")), normalize_email(F.col("customer_email"))
    )
    contacts = records.withColumn(
        "contact", F.explode(F.array_distinct(F.array_compact(contact_keys)))
    )
    contact_names = checkpoint(
        contacts.groupBy("contact", "name").agg(
            F.count_distinct(contact_keys).alias("accounts")
        )
    )
    words = checkpoint(
        _explode_name_words(contact_names, vocabulary).withColumn(
            "node", F.concat_ws(" ", "word", "contact")
        )
    )

    spellings = words.select("contact", "node", "bearers", "patterns").distinct()
    patterns = spellings.withColumn("pattern", F.explode("patterns"))
    typo_edges = patterns.select(
        "node",
        F.min("node").over(Window.partitionBy("contact", "pattern")).alias("other"),
    )
    clustered = spellings.join(
        connected_components(typo_edges.filter(F.col("node") != F.col("other"))),
        "node",
        "left",
    )
    clustered = checkpoint(
        clustered.select(
            "node", F.coalesce("component", "node").alias("meant"), "bearers"
        )
    )
    frequencies = clustered.groupBy("meant").agg(
        _background_frequency(F.max("bearers"), record_count).alias("share")
    )
    canonical_words = salted_lookup_join(
        clustered.drop("bearers"), frequencies, ["meant"], spread_by="node"
    )

    canonical_names = salted_lookup_join(
        words, canonical_words, ["node"], spread_by="name"
    ).groupBy("contact", "name")
    canonical_names = canonical_names.agg(
        F.sort_array(F.collect_list("meant")).alias("meant"),
        F.product("share").alias("share"),
    )
    account_counts = contact_names.groupBy("contact").agg(
        F.sum("accounts").alias("accounts")
    )
    with_counts = salted_lookup_join(
        canonical_names, account_counts, ["contact"], spread_by="name"
    )
    chance_matches = F.greatest(F.col("accounts") - 2, F.lit(0)) * F.col("share")
    groups = with_counts.select(
        "contact",
        "name",
        _group_hash("contact", "meant"),
        _confidence(CONTACT_MATCH_PRIOR, chance_matches),
    )
    scored = salted_lookup_join(
        contacts, groups, ["contact", "name"], spread_by="line_no"
    )
    return scored.select("line_no", "name", "group", "confidence")


def _group_hash(match_type: str, *keys: Column | str) -> Column:
    return F.unhex(F.md5(F.concat_ws("\n", F.lit(match_type), *keys))).alias("group")


def _confidence(true_matches: float | Column, chance_matches: Column) -> Column:
    return (true_matches / (true_matches + chance_matches)).alias("confidence")


def _background_frequency(occurrences: Column, record_count: int) -> Column:
    """Return the smoothed fraction of records containing a word, excluding the two being compared."""
    return (F.greatest(occurrences - 2, F.lit(0)) + 0.5) / max(record_count - 1, 1)


def _explode_name_words(names: DataFrame, vocabulary: DataFrame) -> DataFrame:
    return salted_lookup_join(
        names.withColumn("word", F.explode(F.split("name", " "))),
        vocabulary,
        ["word"],
        spread_by="name",
    )


def _build_vocabulary(name_counts: DataFrame) -> DataFrame:
    """Return each `word` with its count (`uses`), adjusted count (`bearers`) and shared typo `patterns`.

    Different people misspell a common word in the same ways, so the adjusted count is the highest within one typo.
    There are far fewer words than names, so the many patterns that match no other word are pruned at this level.
    Words with digits get no patterns, because a different digit means a different number rather than a typo.
    """
    word = F.col("word")
    words = name_counts.withColumn("word", F.explode(F.split("name", " ")))
    vocabulary = words.groupBy(word).agg(F.sum("count").alias("bearers"))
    patterns = (
        vocabulary.filter(~word.rlike(r"\p{N}"))
        .withColumn("at", F.explode(F.sequence(F.lit(0), F.length(word))))
        .select(
            word,
            "bearers",
            F.explode(typo_patterns(word, F.col("at"))).alias("pattern"),
        )
        .dropna()
        .withColumn("pattern", F.xxhash64("pattern"))
    )
    pattern_window = Window.partitionBy("pattern")
    shared_patterns = patterns.withColumns(
        {
            "shared": F.min(word).over(pattern_window)
            != F.max(word).over(pattern_window),
            "most": F.max("bearers").over(pattern_window),
        }
    ).filter("shared")
    patterns_by_word = shared_patterns.groupBy(word).agg(
        F.collect_set("pattern").alias("patterns"), F.max("most").alias("most")
    )
    enriched = vocabulary.join(patterns_by_word, "word", "left").withColumn(
        "uses", F.col("bearers")
    )
    return checkpoint(
        enriched.select(
            word, "patterns", "uses", F.coalesce("most", "bearers").alias("bearers")
        )
    )


def _similarity(left: Column, right: Column) -> Column:
    """Return one minus the normalised Levenshtein distance, counting edits only in words the names don't share."""
    left_words = F.split(left, " ")
    right_words = F.split(right, " ")
    left_only = F.array_except(left_words, right_words)
    right_only = F.array_except(right_words, left_words)
    edit_distance = F.levenshtein(
        F.array_join(left_only, " "), F.array_join(right_only, " ")
    )
    return 1 - edit_distance / F.greatest(F.length(left), F.length(right))
