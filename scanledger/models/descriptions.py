"""Map free-text series descriptions to standard names."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanledger.functions.text import blank_to_null
from scanledger.models.features import normalize_text
from scanledger.models.vocabulary import VOCABULARY, build_standard_glossary
from scanledger.operators.keyed import skew_join, union_by_name
from scanledger.scratch import checkpoint

FACETS = list(VOCABULARY)

_THICKNESS_PATTERN = r"[0-9]+[.,][0-9]+(?: ?mm)?|[0-9]+ ?mm"
_WORD_PATTERN = r"[\p{L}\p{N}]+(?:=[0-9]+|[*%])?"

# Short words are too similar for reliable typo correction, e.g. "pain" and "plain".
# Both words must be at least this long, and at least one must be longer.
_MIN_TYPO_WORD_LENGTH = 5

# Display labels for the single-valued facets in a standard name.
_FACET_LABELS = {
    "side": {"left": "Left", "right": "Right", "both": "Bilateral"},
    "contrast": {
        "with": "Contrast",
        "without": "Non-contrast",
        "both": "Pre- and post-contrast",
    },
}


def harmonize_descriptions(
    series: DataFrame, glossary: DataFrame | None = None
) -> DataFrame:
    """Return one row per distinct description, with its `standard_name`, searchable facets and series count.

    A name depends only on the description and the `glossary` (`term`, `facet`, `meaning`), which defaults to the
    built-in one. Matching ignores case, accents, punctuation, term order and one typo per word. A term
    contained in a longer match is skipped. `side` and `contrast` are single-valued and become 'both' if the
    terms conflict; contrast defaults to 'unknown'. Unmatched words go into `remarks`, or form the name
    if no term matches.
    """
    glossary = (
        build_standard_glossary(series.sparkSession) if glossary is None else glossary
    )
    terms = glossary.filter(F.col("facet").isin(FACETS)).select(
        _tokenize("term").alias("term"), "facet", "meaning"
    )
    descriptions = series.groupBy("seriesdescription").agg(
        F.count("*").alias("n_series")
    )
    corrected = checkpoint(
        _correct_typos(
            descriptions, terms.select(F.explode("term").alias("spelling")).distinct()
        )
    )
    parsed = (
        union_by_name(corrected, _match_longest_terms(corrected, terms))
        .groupBy("seriesdescription", "n_series")
        .agg(F.max("typed").alias("typed"), F.collect_set("found").alias("found"))
    )
    return _with_standard_name(parsed)


def _tokenize(col_name: str) -> Column:
    return F.coalesce(
        F.regexp_extract_all(
            normalize_text(col_name), F.lit(f"{_THICKNESS_PATTERN}|{_WORD_PATTERN}"), 0
        ),
        F.array(),
    )


def _correct_typos(descriptions: DataFrame, spellings: DataFrame) -> DataFrame:
    """Add the original tokens as `typed` and the spell-corrected tokens as `words`."""
    tokens = descriptions.withColumn(
        "word", F.explode_outer(F.array_distinct(_tokenize("seriesdescription")))
    )
    corrections = _find_nearest_spellings(tokens.select("word").distinct(), spellings)
    map_entry = F.when(F.col("spelling").isNotNull(), F.struct("word", "spelling"))
    return (
        skew_join(tokens, corrections, "word")
        .groupBy(*descriptions.columns)
        .agg(F.map_from_entries(F.collect_list(map_entry)).alias("fixes"))
        .withColumn("typed", _tokenize("seriesdescription"))
        .withColumn(
            "words",
            F.transform("typed", lambda word: F.coalesce(F.col("fixes")[word], word)),
        )
        .drop("fixes")
    )


def _find_nearest_spellings(words: DataFrame, spellings: DataFrame) -> DataFrame:
    """Find each word's nearest `spelling` within one substituted, deleted, inserted or moved letter.

    Uses symmetric deletion: such words become equal after deleting at most one letter from each, so an equi-join
    on the deletion variants finds them. Words two or more letters longer than every spelling cannot match.
    """
    word, spelling = F.col("word"), F.col("spelling")
    lengths = (F.length(word), F.length(spelling))
    distance = F.levenshtein(word, spelling)
    is_anagram = F.sort_array(F.split(word, "")) == F.sort_array(F.split(spelling, ""))
    is_long_enough = (F.least(*lengths) >= _MIN_TYPO_WORD_LENGTH) & (
        F.greatest(*lengths) > _MIN_TYPO_WORD_LENGTH
    )
    is_fuzzy_match = (
        is_long_enough
        & (word.substr(1, 1) == spelling.substr(1, 1))
        & ((distance <= 1) | is_anagram)
    )
    return (
        words.filter(
            F.length(word) <= spellings.agg(F.max(F.length(spelling))).scalar() + 1
        )
        .withColumn("variant", F.explode(_deletion_variants(word)))
        .join(
            spellings.withColumn("variant", F.explode(_deletion_variants(spelling))),
            "variant",
        )
        .filter((word == spelling) | is_fuzzy_match)
        .groupBy("word")
        .agg(F.min(F.struct(distance, spelling))["spelling"].alias("spelling"))
    )


def _deletion_variants(word: Column) -> Column:
    return F.transform(
        F.sequence(F.lit(1), F.length(word) + 1),
        lambda pos: F.overlay(word, F.lit(""), pos, 1),
    )


def _match_longest_terms(descriptions: DataFrame, terms: DataFrame) -> DataFrame:
    """Return one row per term `found` in a description, excluding matches that overlap a longer one."""
    tokens = descriptions.select(
        "seriesdescription",
        "n_series",
        "words",
        F.posexplode("words").alias("start", "word"),
    )
    term_length = F.size("term")
    positions = F.sequence("start", F.col("start") + term_length - 1)
    max_term_length = F.max(term_length).over(
        Window.partitionBy("seriesdescription", "place")
    )
    return (
        tokens.join(terms.withColumn("word", F.get("term", 0)), "word")
        .filter(F.slice("words", F.col("start") + 1, term_length) == F.col("term"))
        .withColumn("found", F.struct("facet", "meaning", positions.alias("places")))
        .withColumn("place", F.explode(positions))
        .withColumn("is_longest", term_length == max_term_length)
        .groupBy("seriesdescription", "n_series", "found")
        .agg(F.bool_and("is_longest").alias("is_longest"))
        .filter("is_longest")
    )


def _with_standard_name(parsed: DataFrame) -> DataFrame:
    def join_words(words: Column) -> Column:
        return blank_to_null(F.array_join(words, " "))

    def resolve_facet(facet: str) -> Column:
        meanings = F.array_sort(
            F.array_distinct(
                F.filter("found", lambda term: term["facet"] == facet)["meaning"]
            )
        )
        return F.when(
            F.lit(facet in _FACET_LABELS) & (F.size(meanings) > 1), "both"
        ).otherwise(join_words(meanings))

    def format_facet(facet: str) -> Column:
        labels = [
            F.when(F.col(facet) == value, label)
            for value, label in _FACET_LABELS.get(facet, {}).items()
        ]
        return F.coalesce(*labels, F.col(facet))

    def is_thickness(word: Column) -> Column:
        return word.rlike(rf"\A(?:{_THICKNESS_PATTERN})\z")

    def is_unmatched(word: Column, position: Column) -> Column:
        return ~is_thickness(word) & ~F.array_contains(
            F.flatten("found.places"), position
        )

    thicknesses_mm = F.transform(
        F.filter("typed", is_thickness),
        lambda mm: F.translate(mm, ",m ", ".").cast("double"),
    )
    unmatched_text = join_words(F.filter("typed", is_unmatched))
    has_match = F.size("found") > 0
    thickness_label = F.concat(F.col("thickness_mm").cast("string"), F.lit(" mm"))
    name = F.concat_ws(
        " ",
        *map(format_facet, FACETS),
        F.when(~has_match, F.initcap(unmatched_text)),
        thickness_label,
    )
    return (
        parsed.withColumns(
            {
                **{facet: resolve_facet(facet) for facet in FACETS},
                "thickness_mm": F.array_max(thicknesses_mm),
            }
        )
        .withColumns(
            {
                "standard_name": blank_to_null(name),
                "remarks": F.when(has_match, unmatched_text),
            }
        )
        .select(
            "seriesdescription",
            "standard_name",
            *FACETS,
            "thickness_mm",
            "remarks",
            "n_series",
        )
        .fillna({"contrast": "unknown"})
    )
