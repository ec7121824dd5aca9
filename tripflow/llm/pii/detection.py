"""Detect PII mentions and resolve each one to a canonical entity.

Addresses and numbers are matched by regex. A person's name is detected by a title, an introduction
or a common given name before a capitalised word. Each word of that name is then matched throughout
the same text, including in uppercase. All patterns are static, and a join distinguishes names from
other words, so the cost is linear regardless of how many people a text mentions.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    explode,
    flatten,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    upper,
    when,
)

from tripflow.llm.pii.names import (
    GENDERED_FAMILY_NAMES,
    INTRODUCTIONS,
    SCRIPTS,
    TITLES,
    UNKNOWN,
)
from tripflow.operators.joins import join_lookup

GIVEN_NAME = "given_name"
FAMILY_NAME = "family_name"
NUMBER_KINDS = "iban", "card", "ssn", "phone"

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEXTET = r":[\da-f]{1,4}"
_YEAR_SEQUENCE_PATTERN = r"(?:(?:19|20)\d\d[ -]){3}"
# All quantifiers are bounded, so matching takes linear time on any input.
_PII_PATTERNS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    "ip": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "ipv6": (
        r"(?i:(?=[a-f:]{0,38}\d)(?:[23][\da-f]{3}|f[cd][\da-f]{2}|fe80)"
        rf"(?:(?:{_HEXTET}){{7}}|(?:{_HEXTET}){{0,5}}:(?:{_HEXTET}){{1,6}}))"
    ),
    "iban": r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
    # Match 16-digit cards from any issuer. Other lengths require a payment network prefix.
    "card": (
        rf"(?<!\d\.)(?:\d{{16}}|(?!{_YEAR_SEQUENCE_PATTERN})\d{{4}}(?:[ -]\d{{4}}){{3}}"
        r"|[2-6]\d{3}(?:\d{9,15}|[ -]\d{6}[ -]\d{5}))"
    ),
    "ssn": r"\d{3}-\d\d-\d{4}",
    "phone": (
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[ .-])\d{3,4}[ .-]\d{4}"
        r"|\+\d(?:[ .-]?\d){7,14}|0[1-9]\d{1,3}[ /-]\d{6,8}|0[1-9](?:\.\d\d){4}"
    ),
}
_COUNTRY_CODE_PATTERN = r"^\+(?:[17]|\d{2,3}(?=[ .(-])|\d\d)"

_WORD_START = r"(?<![\p{L}\p{N}])"
_WORD_END = r"(?![\p{L}\p{N}])"
_CAPITALISED_WORD_PATTERN = (
    r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}{1,30}(?:-?\p{Lu}\p{Ll}{1,30})?"
)
_CANDIDATE_NAME_PATTERN = r"\p{Lu}(?:['’]\p{Lu})?\p{L}{1,62}+"
_INITIALS_AND_PARTICLES_PATTERN = (
    r"(?:\p{Lu}\. ){0,2}(?:(?:v[ao]n(?: de[nr])?|de(?: la)?|d[aiu]|del) )?"
)
_GIVEN_NAMES = {
    gender: " ".join(script.given_names[gender] for script in SCRIPTS.values())
    for gender in TITLES
}


def _build_alternation(words_by_gender: dict[str, str]) -> str:
    return "(?:" + "|".join(" ".join(words_by_gender.values()).split()) + ")"


_TITLE_PATTERN = rf"{_build_alternation(TITLES)}\.? "
_INTRODUCTION_PATTERN = f"(?:{'|'.join(INTRODUCTIONS)}) "
_GIVEN_NAME_PATTERN = (
    rf"{_build_alternation(_GIVEN_NAMES)}(?:-\p{{Lu}}\p{{Ll}}{{1,30}})? "
)
_PERSON_PATTERN = (
    rf"{_WORD_START}(?:{_INTRODUCTION_PATTERN}(?:{_TITLE_PATTERN}){{0,3}}(?:{_CAPITALISED_WORD_PATTERN} )?"
    rf"|(?=[\p{{Lu}}гκ][\p{{L}}-]{{1,44}}+\.? {_INITIALS_AND_PARTICLES_PATTERN}\p{{Lu}})"
    rf"(?:(?:{_TITLE_PATTERN}){{1,3}}(?:{_CAPITALISED_WORD_PATTERN} )?|(?:{_GIVEN_NAME_PATTERN}){{1,2}}))"
    rf"{_INITIALS_AND_PARTICLES_PATTERN}{_CAPITALISED_WORD_PATTERN}{_WORD_END}"
)


def first_matching_key(
    conditions: dict[str, Column], default: Column | str | None
) -> Column:
    """Return the first key whose condition is true, or `default` if there is none."""
    return reduce(
        lambda acc, key: when(conditions[key], key).otherwise(acc),
        reversed(conditions),
        lit(default),
    )


def _lookup_gender(
    word: Column, words_by_gender: dict[str, str], default: Column | str
) -> Column:
    first_part = substring_index(word, "-", 1)
    conditions = {
        gender: first_part.isin(words.split())
        for gender, words in words_by_gender.items()
    }
    return first_matching_key(conditions, default)


def _parse_name_words(person: Column) -> Column:
    name_with_titles = regexp_replace(person, f"^{_INTRODUCTION_PATTERN}", "")
    name = regexp_replace(name_with_titles, f"^(?:{_TITLE_PATTERN})+", "")
    words = regexp_extract_all(name, lit(_CAPITALISED_WORD_PATTERN), 0)
    title_gender = _lookup_gender(
        regexp_extract(name_with_titles, r"^\p{L}+", 0), TITLES, UNKNOWN
    )

    def classify_word(word: Column, index: Column) -> Column:
        is_family_name = (index == size(words) - 1) & (
            (index > 0) | (name != name_with_titles)
        )
        suffix_matches = {
            gender: word.rlike(suffix)
            for gender, suffix in GENDERED_FAMILY_NAMES.items()
        }
        gender = when(is_family_name, first_matching_key(suffix_matches, UNKNOWN))
        return struct(
            word.alias("word"),
            when(is_family_name, FAMILY_NAME).otherwise(GIVEN_NAME).alias("kind"),
            gender.otherwise(_lookup_gender(word, _GIVEN_NAMES, title_gender)).alias(
                "gender"
            ),
            array_join(words, " ").alias("person"),
        )

    return transform(words, classify_word)


def extract_names(text: Column) -> Column:
    """Return an array of each name `word` with its `kind`, `gender` and full name (`person`)."""
    person_matches = array_distinct(regexp_extract_all(text, lit(_PERSON_PATTERN), 0))
    return flatten(transform(person_matches, _parse_name_words))


def may_have_mentions(text: Column, names: Column) -> Column:
    """Return a cheap prefilter condition that is false only for texts without mentions."""
    return (size(names) > 0) | text.rlike("[0-9@]")


def _apply_candidate_pattern(
    names: Column, regex_fn: Callable[[str], Column]
) -> Column:
    def apply_alternation(*patterns: str) -> Column:
        return regex_fn(f"{_WORD_START}(?:{'|'.join(patterns)}){_WORD_END}")

    pii_patterns = _PII_PATTERNS.values()
    return when(
        size(names) > 0, apply_alternation(*pii_patterns, _CANDIDATE_NAME_PATTERN)
    ).otherwise(apply_alternation(*pii_patterns))


def extract_candidates(text: Column, names: Column) -> Column:
    """Extract all addresses and numbers, plus capitalised words if the text has any `names`."""
    return _apply_candidate_pattern(
        names, lambda pattern: regexp_extract_all(text, lit(pattern), 0)
    )


def split_around_candidates(text: Column, names: Column) -> Column:
    """Return the text segments before each `extract_candidates` match and after the last one."""
    return _apply_candidate_pattern(names, lambda pattern: split(text, pattern))


def _build_name_lookup(names: DataFrame) -> DataFrame:
    """Map each name `mention` in a `row` to the `name` struct of its first occurrence there.

    If a person's gender is unknown in one text, it is filled in from the others when they agree.
    """
    gender = col("gender")
    word = col("word")
    join_keys = ["person", "kind", "word"]
    consensus_gender = when(F.min(gender) == F.max(gender), F.min(gender)).alias(
        "agreed"
    )
    gender_lookup = (
        names.where(gender != UNKNOWN).groupBy(*join_keys).agg(consensus_gender)
    )
    return (
        join_lookup(names, gender_lookup, join_keys, "left")
        .withColumn("gender", coalesce("agreed", gender))
        .withColumn("word", explode(split(word, "-")))
        .withColumn("mention", explode(array(word, upper(word))))
        .groupBy("row", "mention")
        .agg(F.min(struct("place", "word", "kind", "gender")).alias("name"))
    )


def resolve_entities(candidates: DataFrame, names: DataFrame) -> DataFrame:
    """Add the `kind`, `gender` and `value` of the entity that each `mention` in a `row` refers to.

    `names` holds each row's `extract_names` entries with their index (`place`). Words that are not
    names get a null `kind`.
    """
    mention = col("mention")
    pattern_matches = {
        kind: mention.rlike(f"^(?:{pattern})$")
        for kind, pattern in _PII_PATTERNS.items()
    }
    return (
        join_lookup(candidates, _build_name_lookup(names), ["row", "mention"], "left")
        .withColumn(
            "kind", coalesce("name.kind", first_matching_key(pattern_matches, None))
        )
        .withColumn("gender", coalesce("name.gender", lit(UNKNOWN)))
        .withColumn("value", coalesce("name.word", _canonicalise(mention, col("kind"))))
        .drop("name")
    )


def extract_country_code(mention: Column) -> Column:
    """Return a phone number's country code prefix, or an empty string if it has none."""
    return regexp_extract(mention, _COUNTRY_CODE_PATTERN, 0)


def strip_country_code(mention: Column) -> Column:
    return regexp_replace(mention, _COUNTRY_CODE_PATTERN, "")


def _canonicalise(mention: Column, kind: Column) -> Column:
    """Strip separators and phone country codes from numbers; lowercase email and IPv6 addresses."""
    normalised_number = regexp_replace(strip_country_code(mention), "[^0-9A-Z]", "")
    return (
        when(kind.isin(*NUMBER_KINDS), normalised_number)
        .when(kind.isin("email", "ipv6"), lower(mention))
        .otherwise(mention)
    )
