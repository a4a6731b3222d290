"""License detection using the Dice coefficient over word bigrams, implemented in Spark SQL.

A license may be a whole file, a header or a single sentence, so each text is compared at document,
paragraph and sentence level. For Dice >= t, both the smaller bigram set and the intersection must
be at least t / (2 - t) times the size of the larger set. The size bound selects candidate
templates; the overlap bound filters out nearly every passage during the scan.

Variants of a license differ by only a word or two, which barely affects the coefficient. A match is
therefore attributed to a license only if both sides also state the same versions and restrictions.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    arrays_zip,
    bit_or,
    bool_or,
    broadcast,
    call_function,
    ceil,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    expr,
    floor,
    from_json,
    get,
    getbit,
    greatest,
    inline,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    sequence,
    shiftrightunsigned,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from proteotally.functions.text import prevent_inlining
from proteotally.llm.license_templates import TEMPLATES
from proteotally.workspace import materialize

WORD_PATTERN = r"[\p{L}\p{N}]+"
# A line without words, such as a bare comment marker, ends a paragraph. A sentence ends at terminal
# punctuation or at a line break followed by a capital letter.
PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*+\n"
SENTENCE_BREAK = r"[.!?\n](?:(?<!\n)\s|(?<=\n)(?=[^\p{L}\p{N}\n]*+[\p{Lu}\n]))"

# Lowercase spelling variants mapped to their canonical form.
SPELLING_NORMALIZATIONS = {
    "licenc": "licens",
    "non-commercial": "noncommercial",
    "noderivs": "noderivatives",
    "no-derivatives": "noderivatives",
    "share-alike": "sharealike",
}
# Match a restriction, a variant, or a version number after a license name, in space-joined words.
CC_RESTRICTIONS_PATTERN = "nc|nd|sa|noncommercial|noderivatives|sharealike"
VERSION_PREFIX_PATTERN = f"version|v|license|gpl|gfdl|mpl|apache|bsd|cc0|cc by|attribution|{CC_RESTRICTIONS_PATTERN}"
VARIANT_TERM_PATTERN = (
    rf"\b(?:{CC_RESTRICTIONS_PATTERN}|non commercial|no deriv\w+|share alike|lesser|library g\w+|affero)\b"
    rf"|\b[al]?gpl\b|(?<=(?:{VERSION_PREFIX_PATTERN}) ?)\d\d?(?: [1-9])?\b"
)
UNKNOWN_VARIANT = "LicenseRef-Unknown"

# Template parts with fewer bigrams cannot identify a license. Individual sentences of a long
# template are too generic, so only its longer paragraphs are used.
MIN_PART_BIGRAMS = 10
LONG_TEXT_CHARACTERS = 3_000
LEAST_PARAGRAPH_BIGRAMS = 40
# Minimum number of untied matching bigrams per template character to report an additional license.
SURE_BIGRAM_RATE = 0.01
FILTER_WORDS = 4_096
MAX_TEMPLATE_CHARACTERS = 2_000_000
EPSILON = 1e-9


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    least_dice: float = 0.8,
) -> DataFrame:
    """Return ``doc_id, license, dice, licenses`` for each distinct ``doc_id``, including null.

    ``templates`` holds (license name, text) pairs. Words are lowercase alphanumeric runs, normalized
    with ``SPELLING_NORMALIZATIONS``. Each passage is assigned to its most similar templates with a
    coefficient of at least ``least_dice``, or to ``UNKNOWN_VARIANT`` if it differs from all of them
    in a version or restriction. ``license`` is the one with the most matching bigrams, with ties
    broken by shortest template and any remaining tie reported as unknown; ``dice`` is its highest
    coefficient. ``licenses`` also includes any license with enough untied matches.

    A null, empty or unlicensed text yields null, null and an empty list, and an empty input yields
    no rows. Time and memory are linear in text length. Rows sharing a ``doc_id`` are scanned as one
    document, and other columns are ignored.
    """
    if not 0 < least_dice <= 1:
        raise ValueError("least_dice must be above 0 and at most 1")
    min_ratio = least_dice / (2 - least_dice) - EPSILON
    template_parts = _build_template_parts(documents.sparkSession, templates)
    passages = _find_candidate_passages(documents, template_parts, min_ratio)

    template_size = size("template")
    candidate_sizes = explode(
        sequence(ceil(template_size * min_ratio), floor(template_size / min_ratio))
    ).alias("size")
    overlap_size = size(array_intersect("bigrams", "template"))
    has_extra_terms = size(array_except("terms", "allowed")) > 0
    # A copy of a long license may be truncated, but a notice must contain all its variant terms.
    is_notice = col("extent") <= LONG_TEXT_CHARACTERS
    has_missing_terms = is_notice & (size(array_except("stated", "terms")) > 0)
    matches = (
        passages.withColumn("size", size("bigrams"))
        .join(broadcast(template_parts.select("part", candidate_sizes)), "size")
        .join(broadcast(template_parts), "part")
        .withColumns(
            {"shared": overlap_size, "agrees": ~(has_extra_terms | has_missing_terms)}
        )
        .withColumn("dice", 2 * col("shared") / (template_size + col("size")))
        .filter(col("dice") >= least_dice)
    )
    detected_licenses = _summarize_matches(matches).withColumnRenamed(
        "doc_id", "found_id"
    )
    doc_ids = documents.select("doc_id").distinct()
    return doc_ids.join(
        detected_licenses, expr("doc_id <=> found_id"), "left"
    ).selectExpr("doc_id", "license", "dice", "coalesce(licenses, array()) AS licenses")


def _build_template_parts(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build a lookup table of bigrams for each full template and its longer passages.

    ``stated`` holds the part's variant terms and ``extent`` the length of the full template.
    ``allowed`` equals ``stated``, or falls back to the full template's terms if the part has none.
    """
    if not 0 < sum(len(text) for _, text in templates) <= MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"templates must hold 1 to {MAX_TEMPLATE_CHARACTERS} characters"
        )
    license_names = lit([name for name, _ in templates]).alias("license")
    unwrapped_texts = lit(
        [re.sub(r"(?<!\n)\n(?!\n)", " ", text) for _, text in templates]
    )
    templates_df = spark.range(1, numPartitions=1).select(
        inline(arrays_zip(license_names, unwrapped_texts.alias("text")))
    )
    text = col("text")
    text_length = length("text")
    is_long = text_length > LONG_TEXT_CHARACTERS
    passages = when(is_long, _split_passages(text, [PARAGRAPH_BREAK])).otherwise(
        _split_passages(text)
    )
    min_bigrams = when(col("passage") == text, 1).when(is_long, LEAST_PARAGRAPH_BIGRAMS)
    template_parts = (
        templates_df.withColumn("all_terms", _terms(_words(text)))
        .withColumn("passage", explode(passages))
        .withColumn("words", prevent_inlining(_words(col("passage"))))
        .withColumns(
            {"template": _bigrams(col("words")), "stated": _terms(col("words"))}
        )
        .filter(size("template") >= min_bigrams.otherwise(MIN_PART_BIGRAMS))
        .withColumn("allowed", expr("IF(size(stated) > 0, stated, all_terms)"))
        .groupBy("license", "template", "stated", "allowed")
        .agg(F.min(text_length).alias("extent"))
    )
    return materialize(template_parts.withColumn("part", monotonically_increasing_id()))


def _find_candidate_passages(
    documents: DataFrame, template_parts: DataFrame, min_ratio: float
) -> DataFrame:
    """Return ``doc_id, passage, bigrams, terms`` for passages with enough template overlap.

    A word-level prefilter runs first: a passage with n distinct words has at least n - 1 bigrams,
    and one with k words in the template vocabulary shares at most k - 1. Passages that pass are
    then checked against the same overlap bound using their actual bigrams.
    """
    template_bigrams = template_parts.select(explode("template").alias("text"))
    count_known_bigrams = _make_approx_match_counter(template_bigrams)
    count_known_words = _make_approx_match_counter(
        template_bigrams.select(explode(split("text", " ")).alias("text"))
    )

    def has_min_overlap(passage_bigrams: Column) -> Column:
        return count_known_bigrams(passage_bigrams) >= min_ratio * size(passage_bigrams)

    def is_candidate(words: Column) -> Column:
        min_overlap = min_ratio * greatest(size(array_distinct(words)) - 1, lit(1))
        return (count_known_words(words) - 1 >= min_overlap) & _bind_once(
            _bigrams(words), has_min_overlap
        )

    tokenized_passages = transform(_split_passages(col("text")), _words)
    candidates = documents.select(
        "doc_id", explode(F.filter(tokenized_passages, is_candidate)).alias("words")
    )
    words = col("words")
    features = candidates.select(
        "doc_id", xxhash64(words), _bigrams(words), _terms(words)
    )
    return features.toDF("doc_id", "passage", "bigrams", "terms")


def _make_approx_match_counter(vocabulary: DataFrame) -> Callable[[Column], Column]:
    """Return a function that counts the array elements found in ``vocabulary.text``.

    Uses a single-hash Bloom filter, so the count may include false positives.
    """

    def get_bit_position(text: Column | str) -> tuple[Column, Column]:
        return F.hash(text).bitwiseAND(FILTER_WORDS - 1), shiftrightunsigned(
            F.hash(text), 26
        )

    word_index, bit_index = get_bit_position("text")
    bitmask = bit_or(call_function("shiftleft", lit(1).cast("bigint"), bit_index))
    masks_by_index = dict(vocabulary.groupBy(word_index).agg(bitmask).collect())
    bitset_json = str([masks_by_index.get(index, 0) for index in range(FILTER_WORDS)])
    bitset = from_json(lit(bitset_json), "array<bigint>")

    def might_contain(text: Column) -> Column:
        word_index, bit_index = get_bit_position(text)
        return getbit(get(bitset, word_index), bit_index) == 1

    return lambda texts: size(F.filter(texts, might_contain))


def _summarize_matches(matches: DataFrame) -> DataFrame:
    passage_window = Window.partitionBy("doc_id", "passage")
    document_window = Window.partitionBy("doc_id")
    license_name = (
        when(col("agrees"), col("license")).otherwise(UNKNOWN_VARIANT).alias("license")
    )
    has_version = exists("terms", lambda term: term.rlike("^[0-9]"))
    best_matches = (
        matches.groupBy(
            "doc_id", "passage", license_name, has_version.alias("is_explicit")
        )
        .agg(
            expr("max((agrees, dice, shared)) AS best"), F.min("extent").alias("extent")
        )
        .withColumn("top", F.max("best").over(passage_window))
        .filter("best.agrees = top.agrees AND best.dice = top.dice")
        .withColumn("untied", count("*").over(passage_window) == 1)
    )
    # If a document has an unknown variant, keep a versioned license only when a passage states the
    # version, since boilerplate disclaimers are shared across versions.
    license_scores = (
        best_matches.groupBy("doc_id", "license")
        .agg(
            expr("(-sum(best.shared), min(extent)) AS place"),
            F.max("best.dice").alias("dice"),
            expr(
                f"sum(IF(untied, best.shared / extent, 0)) >= {SURE_BIGRAM_RATE} AS untied"
            ),
            bool_or("is_explicit").alias("is_explicit"),
        )
        .withColumn(
            "doubted", bool_or(col("license") == UNKNOWN_VARIANT).over(document_window)
        )
        .filter("is_explicit OR NOT doubted OR NOT license RLIKE '[0-9][.][0-9]'")
    )
    return (
        license_scores.groupBy("doc_id")
        .agg(
            expr("sort_array(collect_list((place, license, dice))) AS ranked"),
            collect_list(when(col("untied"), col("license"))).alias("sure"),
        )
        .withColumn("is_tied", expr("ranked[0].place = get(ranked, 1).place"))
        .withColumn(
            "license", expr(f"IF(is_tied, '{UNKNOWN_VARIANT}', ranked[0].license)")
        )
        .selectExpr(
            "doc_id",
            "license",
            "ranked[0].dice AS dice",
            "sort_array(array_union(sure, array(license))) AS licenses",
        )
    )


def _split_passages(
    text: Column, delimiters: Sequence[str] = (PARAGRAPH_BREAK, SENTENCE_BREAK)
) -> Column:
    return array_distinct(
        concat(array(text), *[split(text, pattern) for pattern in delimiters])
    )


def _words(passage: Column) -> Column:
    passage = lower(passage)
    for spelling, canonical in SPELLING_NORMALIZATIONS.items():
        passage = replace(passage, lit(spelling), lit(canonical))
    return regexp_extract_all(passage, lit(WORD_PATTERN), 0)


def _terms(words: Column) -> Column:
    return array_distinct(
        regexp_extract_all(array_join(words, " "), lit(VARIANT_TERM_PATTERN), 0)
    )


def _bigrams(words: Column) -> Column:
    pairs = transform(words, lambda word, i: concat(word, lit(" "), get(words, i + 1)))
    return array_distinct(array_compact(pairs))


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), func)[0]
