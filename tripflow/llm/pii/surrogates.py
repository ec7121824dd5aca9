"""Generate PII surrogates that preserve an entity's kind, gender, script and format.

Generation is deterministic given a `seed`, the HMAC of the entity under a secret key. The same key
reproduces the same surrogates, and without it a guessed value cannot be checked against them.
"""

from collections.abc import Callable
from hashlib import sha256

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_repeat,
    col,
    concat,
    concat_ws,
    conv,
    create_map,
    element_at,
    floor,
    format_string,
    get,
    initcap,
    left,
    lit,
    pmod,
    regexp_extract,
    reverse,
    sha2,
    size,
    split,
    substring,
    substring_index,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tripflow.llm.pii.detection import (
    FAMILY_NAME,
    GIVEN_NAME,
    NUMBER_KINDS,
    extract_country_code,
    first_matching_key,
    strip_country_code,
)
from tripflow.llm.pii.names import SCRIPTS, TITLES, Script

# After this many attempts a format is considered exhausted, and each retry adds one more digit.
FORMAT_PRESERVING_ATTEMPTS = 24
_ATTEMPTS_WITH_REAL_NAMES = 3
_SHA256_BLOCK_BYTES = 64


def hmac_sha256(key: bytes, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA256 (RFC 2104) of a string column."""
    key = (sha256(key).digest() if len(key) > _SHA256_BLOCK_BYTES else key).ljust(
        _SHA256_BLOCK_BYTES, b"\0"
    )
    inner_pad, outer_pad = (
        lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C)
    )
    inner_hash = unhex(sha2(concat(inner_pad, message.cast("binary")), 256))
    return sha2(concat(outer_pad, inner_hash), 256)


def _seeded_int(seed: Column, salt: Column | str, upper_bound: Column | int) -> Column:
    return pmod(xxhash64(seed, lit(salt)), lit(upper_bound)).cast("int")


def _seeded_choice(seed: Column, salt: Column | str, options: Column) -> Column:
    return get(options, _seeded_int(seed, salt, size(options)))


def _build_string(length: Column, generate_part: Callable[[Column], Column]) -> Column:
    placeholders = array_repeat(lit(0), length.cast("int"))
    return array_join(
        transform(placeholders, lambda _, i: generate_part(i).cast("string")), ""
    )


def _generate_digits(seed: Column, length: Column) -> Column:
    return _build_string(length, lambda i: _seeded_int(seed, i, 10))


def detect_script(text: Column) -> Column:
    """Return Cyrillic or Greek if the text contains a letter of that script, otherwise Latin."""
    non_latin_matches = {
        name: text.rlike(rf"\p{{Is{name}}}") for name in SCRIPTS if name != "Latin"
    }
    return first_matching_key(non_latin_matches, "Latin")


def _lookup_by_script(
    script: Column, get_field: Callable[[Script], str], separator: str = " "
) -> Column:
    lookup = create_map(
        *(lit(x) for name, spec in SCRIPTS.items() for x in (name, get_field(spec)))
    )
    return split(lookup[script], separator)


def _lookup_by_script_and_gender(script: Column, gender: Column, field: str) -> Column:
    entries = (
        (f"{name} {gender_key}", getattr(spec, field)[gender_key])
        for name, spec in SCRIPTS.items()
        for gender_key in TITLES
    )
    lookup = create_map(*(lit(x) for entry in entries for x in entry))
    return split(lookup[concat_ws(" ", script, gender)], r"\s+")


def _generate_name(
    seed: Column, attempt: Column, kind: Column, gender: Column, script: Column
) -> Column:
    """Generate a surrogate name, using real given names for the first few attempts.

    Synthetic names get longer with retries, so the candidate pool is never exhausted.
    """
    consonants = _lookup_by_script(script, lambda spec: spec.consonants, "")
    vowels = _lookup_by_script(script, lambda spec: spec.vowels, "")
    stem = _build_string(
        2 + floor(attempt / 4),
        lambda i: concat(
            _seeded_choice(seed, 2 * i, consonants),
            _seeded_choice(seed, 2 * i + 1, vowels),
        ),
    )
    is_given_name = kind == GIVEN_NAME
    endings = when(
        is_given_name, _lookup_by_script_and_gender(script, gender, "given_endings")
    )
    endings = endings.otherwise(
        _lookup_by_script_and_gender(script, gender, "family_endings")
    )
    real_name = _seeded_choice(
        seed, "name", _lookup_by_script_and_gender(script, gender, "given_names")
    )
    synthetic_name = initcap(concat(stem, _seeded_choice(seed, "ending", endings)))
    return when(
        is_given_name & (attempt < _ATTEMPTS_WITH_REAL_NAMES), real_name
    ).otherwise(synthetic_name)


def _randomise_characters(seed: Column, text: Column) -> Column:
    """Randomise digits and letters, preserving punctuation and each letter's script."""

    def replace_char(char: Column, i: Column) -> Column:
        script = detect_script(char)
        letters = when(
            i % 2 == 0, _lookup_by_script(script, lambda spec: spec.consonants, "")
        )
        letters = letters.otherwise(
            _lookup_by_script(script, lambda spec: spec.vowels, "")
        )
        return (
            when(char.rlike(r"\p{N}"), _seeded_int(seed, i, 10).cast("string"))
            .when(char.rlike(r"\p{L}"), _seeded_choice(seed, i, letters))
            .otherwise(char)
        )

    return array_join(transform(split(text, ""), replace_char), "")


def _generate_email(
    seed: Column, value: Column, extra_digits: Column, key: bytes
) -> Column:
    """Generate an email address, mapping domains consistently and preserving the top-level domain."""
    local_part = substring_index(value, "@", 1)
    domain = substring_index(value, "@", -1)
    host = regexp_extract(domain, r"^.*\.", 0)
    tld = substring_index(domain, ".", -1)
    new_host = _randomise_characters(hmac_sha256(key, domain), host)
    return concat(
        _randomise_characters(seed, local_part), extra_digits, lit("@"), new_host, tld
    )


def _generate_ipv4(seed: Column, value: Column) -> Column:
    def generate_same_length_octet(octet: Column, i: Column) -> Column:
        min_value = element_at(lit([1, 10, 128]), F.length(octet))
        max_value = element_at(lit([9, 99, 223]), F.length(octet))
        return (min_value + _seeded_int(seed, i, max_value - min_value + 1)).cast(
            "string"
        )

    return array_join(transform(split(value, r"\."), generate_same_length_octet), ".")


def _generate_ipv6(seed: Column, value: Column) -> Column:
    """Generate an IPv6 address, preserving the first group, which marks it as public or local."""

    def replace_char(char: Column, i: Column) -> Column:
        return (
            when((i < 4) | (char == ":"), char)
            .when(char < "a", _seeded_int(seed, i, 10).cast("string"))
            .otherwise(_seeded_choice(seed, i, lit(list("abcdef"))))
        )

    return array_join(transform(split(value, ""), replace_char), "")


def _generate_card_number(seed: Column, value: Column) -> Column:
    """Generate a card number with the same first (network) digit and a valid Luhn check digit."""
    payload = concat(left(value, lit(1)), _generate_digits(seed, F.length(value) - 2))
    weighted_digits = transform(
        split(reverse(payload), ""),
        lambda digit, i: when(i % 2 == 1, digit)
        .otherwise(translate(digit, "0123456789", "0246813579"))
        .cast("int"),
    )
    return concat(
        payload,
        pmod(-aggregate(weighted_digits, lit(0), lambda acc, x: acc + x), lit(10)),
    )


def _generate_iban(seed: Column, value: Column) -> Column:
    """Generate an IBAN with valid check digits, preserving the country and 4-character bank prefix."""
    country = left(value, lit(2))
    bban = concat(substring(value, 5, 4), _generate_digits(seed, F.length(value) - 8))
    char_values = transform(
        split(concat(bban, country, lit("00")), ""),
        lambda char: conv(char, 36, 10).cast("int"),
    )
    remainder = aggregate(
        char_values,
        lit(0),
        lambda acc, x: (acc * when(x < 10, 10).otherwise(100) + x) % 97,
    )
    return concat(country, format_string("%02d", 98 - remainder), bban)


def _generate_phone_or_ssn(seed: Column, value: Column) -> Column:
    """Generate a phone number or SSN, preserving a leading 0 (trunk prefix).

    Any other leading digit is replaced by one that is valid for both phone numbers and SSNs.
    """
    first_digit = when(value.startswith("0"), 0).otherwise(
        2 + _seeded_int(seed, "first", 7)
    )
    return concat(first_digit, _generate_digits(seed, F.length(value) - 1))


def generate_surrogate(key: bytes, attempt: Column) -> Column:
    """Generate a candidate from a row's `kind`, `gender`, `script`, canonical `value` and `seed`."""
    kind, value = col("kind"), col("value")
    seed = concat_ws(":", "seed", attempt)
    extra_digits = _generate_digits(
        concat(seed, lit("+")), attempt + 1 - FORMAT_PRESERVING_ATTEMPTS
    )
    number = (
        when(kind == "ip", _generate_ipv4(seed, value))
        .when(kind == "ipv6", _generate_ipv6(seed, value))
        .when(kind == "card", _generate_card_number(seed, value))
        .when(kind == "iban", _generate_iban(seed, value))
        .otherwise(_generate_phone_or_ssn(seed, value))
    )
    name = _generate_name(seed, attempt, kind, col("gender"), col("script"))
    return (
        when(kind.isin(GIVEN_NAME, FAMILY_NAME), name)
        .when(kind == "email", _generate_email(seed, value, extra_digits, key))
        .otherwise(concat(number, extra_digits))
    )


def match_mention_format(surrogate: Column, mention: Column, kind: Column) -> Column:
    """Apply the original mention's country code, separators or upper case to its surrogate."""
    separators = split(strip_country_code(mention), "[0-9A-Z]")
    interleaved = zip_with(
        separators, split(surrogate, ""), lambda sep, char: concat_ws("", sep, char)
    )
    return (
        when(
            kind.isin(*NUMBER_KINDS),
            concat_ws("", extract_country_code(mention), interleaved),
        )
        .when(mention == upper(mention), upper(surrogate))
        .otherwise(surrogate)
    )
