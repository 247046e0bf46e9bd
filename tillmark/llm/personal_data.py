"""Column expressions that detect personal data (PII) in text and generate format-preserving surrogates.

A *mention* is a value as it appears in the text. Its *value* is the normalised form: the digits of a number,
or a lowercased address or name. A surrogate is generated per value and then formatted to match each mention.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_union,
    coalesce,
    concat,
    concat_ws,
    conv,
    flatten,
    initcap,
    left,
    length,
    lit,
    lower,
    lpad,
    map_contains_key,
    pmod,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sequence,
    size,
    split,
    str_to_map,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    try_element_at,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tillmark.llm import person_names as names
from tillmark.llm.columns import let

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
# Caseless scripts often have no spaces between words, so their letters may be adjacent to a match.
_START = r"(?<![\p{LC}\p{N}])"
_END = r"(?![\p{LC}\p{N}])"

# In priority order: if several patterns match at the same position, the first is used.
PATTERNS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,127}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    "iban": r"[A-Z]{2}\d{2}(?: ?[A-Z]{4})?(?: ?\d{4}){2,7}(?: ?\d{1,3})?",
    "ip": rf"(?<!\d\.)(?:{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}(?!\.\d)",
    "card": r"(?<!\d\.)(?:\d{4}(?:[ -]?\d{4}){3}|3\d{3}[ -]?\d{6}[ -]?\d{5})",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    r"|\+\d(?:[ .-]?\d){8,14}|0\d(?:[ .]\d{2}){4}|0\d{2,4}[ /-]\d{3,4}[ -]?\d{3,4}",
}
NAME_KIND = "name"
# Phone numbers are identified by their trailing digits, so they match with or without a country code.
PHONE_DIGITS = 10
# Number of attempts that sample from the real name lists. Later attempts generate increasingly long synthetic names.
LISTED_NAME_ATTEMPTS = 3

_STRUCTURED_PII_PATTERN = "|".join(PATTERNS.values())
_GIVEN_ROLES = (names.FEMALE, names.MALE, names.NEUTRAL)
_ROLE_BY_GIVEN_NAME = {
    name: role
    for (_, role), entries in names.NAMES.items()
    if role in _GIVEN_ROLES
    for name in entries.split()
}
_ROLE_BY_TITLE = {
    title: role for role, entries in names.TITLES.items() for title in entries.split()
}
_TITLE_PATTERN = "(?:" + "|".join(_ROLE_BY_TITLE) + r")\.? "
_CAPITAL_PATTERN = (
    r"[\p{Lu}&&[" + "".join(rf"\p{{Is{script}}}" for script in names.LETTERS) + "]]"
)
_NAME_WORD_PATTERN = rf"(?!{_TITLE_PATTERN})(?:\p{{Lu}}['’])?{_CAPITAL_PATTERN}\p{{L}}{{1,40}}+(?:-\p{{Lu}}\p{{L}}{{1,40}}+)?"
_PERSON_PATTERN = rf"(?:{_TITLE_PATTERN}){{1,3}}{_NAME_WORD_PATTERN}(?: {_NAME_WORD_PATTERN}){{0,2}}|(?:(?:{'|'.join(_ROLE_BY_GIVEN_NAME)}) ){{1,3}}{_NAME_WORD_PATTERN}"
# Cheap prefilter that matches at the start of every person name, so most words skip the title and name alternations.
_CAPITAL_LOOKAHEAD = r"(?=[\p{L}-]{2,12}+\.? \p{Lu})"


def has_personal_data(text: Column) -> Column:
    has_structured_pii = text.rlike("[0-9@]") & text.rlike(
        f"{_START}(?:{_STRUCTURED_PII_PATTERN}){_END}"
    )
    return coalesce(
        has_structured_pii
        | text.rlike(f"{_START}{_CAPITAL_LOOKAHEAD}(?:{_PERSON_PATTERN}){_END}"),
        lit(False),
    )


def extract_name_words(text: Column) -> Column:
    """Extract the ``word`` and ``role`` of each part of names that follow a title or start with a known given name."""
    title_roles = _map_literal(_ROLE_BY_TITLE)
    given_name_roles = _map_literal(
        {name.lower(): role for name, role in _ROLE_BY_GIVEN_NAME.items()}
    )

    def assign_roles(words: Column) -> Column:
        def infer_role(word: Column, index: Column) -> Column:
            title_role = coalesce(
                try_element_at(title_roles, words[0]), lit(names.NEUTRAL)
            )
            is_female = lower(word).rlike(names.FEMALE_FAMILY_ENDING)
            family_role = when(is_female, names.FEMALE_FAMILY).otherwise(names.FAMILY)
            given_role = coalesce(
                try_element_at(given_name_roles, lower(word)), title_role
            )
            return when(index < size(words) - 1, given_role).otherwise(family_role)

        parts = transform(
            words,
            lambda word, index: struct(
                word.alias("word"), infer_role(word, index).alias("role")
            ),
        )
        return F.filter(
            parts, lambda part: ~map_contains_key(title_roles, part["word"])
        )

    full_names = regexp_extract_all(
        text, lit(f"{_START}{_CAPITAL_LOOKAHEAD}(?:{_PERSON_PATTERN}){_END}"), 0
    )
    parts = transform(
        array_distinct(full_names), lambda name: let(split(name, r"\.? "), assign_roles)
    )
    return array_distinct(flatten(parts))


def build_mention_pattern(words: Column) -> Column:
    """Build a regex that matches structured PII and every occurrence of the supplied name words."""
    spellings = array_union(words, transform(words, lambda word: upper(word)))
    name_pattern = when(
        size(words) > 0,
        concat(lit(r"|(?=\p{Lu})(?:"), array_join(spellings, "|"), lit(")")),
    )
    return concat_ws(
        "", lit(f"{_START}(?:{_STRUCTURED_PII_PATTERN}"), name_pattern, lit(f"){_END}")
    )


def classify_mention(mention: Column) -> Column:
    kinds = [
        when(mention.rlike(f"^(?:{pattern})$"), kind)
        for kind, pattern in PATTERNS.items()
    ]
    return coalesce(*kinds, lit(NAME_KIND))


def normalise_mention(kind: Column, mention: Column) -> Column:
    national_number = regexp_replace(mention, r"^\+\d{1,3}(?=\D)|^\+\d|\D", "")
    return (
        when(kind.isin("email", "ip", NAME_KIND), lower(mention))
        .when(kind == "phone", right(national_number, lit(PHONE_DIGITS)))
        .otherwise(regexp_replace(mention, "[ -]", ""))
    )


def generate_surrogate(
    kind: Column, value: Column, role: Column, seed: Column, attempt: Column
) -> Column:
    """Generate a surrogate of the same kind, deterministically from ``seed``.

    Cards keep their network digit and IBANs their country code, and both get valid check digits. Email addresses keep
    their punctuation and top-level domain, IP addresses the length of each octet, and names their script and role.
    """
    tld = substring_index(value, ".", -1)
    email_prefix = left(value, length(value) - length(tld))
    octets = transform(
        split(value, r"\."),
        lambda octet, index: _random_octet(length(octet), seed, index),
    )
    card = concat(
        left(value, lit(1)), _randomise_characters(substr(value, lit(3)), seed)
    )
    account = _randomise_characters(substr(value, lit(5)), seed)
    return (
        when(kind == "email", concat(_randomise_characters(email_prefix, seed), tld))
        .when(kind == "ip", array_join(octets, "."))
        .when(kind == "card", let(card, _append_luhn_digit))
        .when(
            kind == "iban",
            let(account, lambda digits: _build_iban(left(value, lit(2)), digits)),
        )
        .when(
            kind == NAME_KIND,
            _generate_name(_detect_script(value), role, seed, attempt),
        )
        .otherwise(_randomise_characters(value, seed))
    )


def match_mention_format(mention: Column, kind: Column, surrogate: Column) -> Column:
    """Format the surrogate to match the mention's case, or its separators and country code."""
    is_uppercase = mention == upper(mention)

    def replace_character(character: Column, index: Column) -> Column:
        offset_from_end = length(
            regexp_replace(substr(mention, index + 1), "[^0-9A-Z]", "")
        )
        should_replace = character.rlike("[0-9A-Z]") & (
            offset_from_end <= length(surrogate)
        )
        return when(
            should_replace, substr(surrogate, -offset_from_end, lit(1))
        ).otherwise(character)

    def match_case(original: Column, replacement: Column) -> Column:
        return when(original == lower(original), replacement).otherwise(
            upper(replacement)
        )

    return (
        when(kind == "ip", surrogate)
        .when(
            kind == NAME_KIND,
            when(is_uppercase, upper(surrogate)).otherwise(initcap(surrogate)),
        )
        .when(
            kind == "email",
            array_join(
                zip_with(split(mention, ""), split(surrogate, ""), match_case), ""
            ),
        )
        .otherwise(_map_characters(mention, replace_character))
    )


def _map_literal(entries: Mapping[str, str]) -> Column:
    return str_to_map(lit(",".join(f"{key}:{value}" for key, value in entries.items())))


def _map_characters(text: Column, func: Callable[[Column, Column], Column]) -> Column:
    return array_join(transform(split(text, ""), func), "")


def _random_int(upper_bound: Column | int, seed: Column, index: Column | int) -> Column:
    return pmod(xxhash64(seed, lit(index)), lit(upper_bound)).cast("int")


def _random_character(characters: Column, seed: Column, index: Column) -> Column:
    return substr(characters, _random_int(length(characters), seed, index) + 1, lit(1))


def _detect_script(text: Column) -> Column:
    non_latin_matches = [
        when(text.rlike(rf"\p{{Is{script}}}"), script)
        for script in names.LETTERS
        if script != "Latin"
    ]
    return coalesce(*non_latin_matches, lit("Latin"))


def _randomise_characters(text: Column, seed: Column) -> Column:
    """Replace digits with random digits, and letters with random lowercase letters of the same script."""
    alphabets = _map_literal(
        {script: "".join(letters) for script, letters in names.LETTERS.items()}
    )

    def randomise(character: Column, index: Column) -> Column:
        letters = when(
            character.rlike(r"\p{L}"), alphabets[_detect_script(character)]
        ).otherwise(character)
        choices = when(character.rlike(r"\p{N}"), "0123456789").otherwise(letters)
        return let(
            choices, lambda characters: _random_character(characters, seed, index)
        )

    return _map_characters(text, randomise)


def _random_octet(digits: Column, seed: Column, index: Column) -> Column:
    min_value = lit([1, 10, 100])[digits - 1]
    range_size = lit([9, 90, 155])[digits - 1]
    return (min_value + _random_int(range_size, seed, index)).cast("string")


def _append_luhn_digit(digits: Column) -> Column:
    terms = transform(
        split(reverse(digits), ""),
        lambda digit, index: when(
            index % 2 == 0, translate(digit, "123456789", "246813579")
        ).otherwise(digit),
    )
    total = aggregate(terms, lit(0), lambda acc, term: acc + term.cast("int"))
    return concat(digits, pmod(-total, lit(10)).cast("string"))


def _build_iban(country: Column, account: Column) -> Column:
    def update_mod97(acc: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (acc * when(number > 9, 100).otherwise(10) + number) % 97

    check_digits = 98 - aggregate(
        split(concat(account, country, lit("00")), ""), lit(0), update_mod97
    )
    return concat(country, lpad(check_digits.cast("string"), 2, "0"), upper(account))


def _generate_name(
    script: Column, role: Column, seed: Column, attempt: Column
) -> Column:
    def choose_from(options: Mapping[tuple[str, str], str]) -> Column:
        lookup = _map_literal(
            {" ".join(key): entries.lower() for key, entries in options.items()}
        )
        choices = split(lookup[concat_ws(" ", script, role)], " ")
        return let(
            choices, lambda entries: entries[_random_int(size(entries), seed, -1)]
        )

    consonants, vowels = (
        _map_literal({s: letters[i] for s, letters in names.LETTERS.items()})[script]
        for i in (0, 1)
    )
    syllables = transform(
        sequence(lit(LISTED_NAME_ATTEMPTS - 1), attempt),
        lambda n: concat(
            _random_character(consonants, seed, 2 * n),
            _random_character(vowels, seed, 2 * n + 1),
        ),
    )
    synthetic_name = concat(array_join(syllables, ""), choose_from(names.ENDINGS))
    return when(attempt < LISTED_NAME_ATTEMPTS, choose_from(names.NAMES)).otherwise(
        synthetic_name
    )
