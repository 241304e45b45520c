"""Generators for synthetic personal data and text. Names, numbers and addresses are fictitious."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    concat_ws,
    format_string,
    initcap,
    lit,
    lower,
    translate,
)

from carehouse.functions.draws import DeterministicSampler

# Seven syllables give about 10**13 names, so collisions stay rare across billions of rows.
SYLLABLES = tuple(
    consonant + vowel for consonant in "bdfghklmnprstvz" for vowel in "aeiou"
)
STREET_SUFFIXES = ("Street", "Lane", "Road", "Avenue", "Court")
RESERVED_MAIL_DOMAINS = ("example.com", "example.net", "example.org")

SENTENCE_SUBJECTS = (
    "The visit",
    "The wait",
    "The advice",
    "The treatment",
    "Recovery",
    "The follow-up",
)
SENTENCE_PREDICATES = (
    "went well",
    "took long",
    "was discussed",
    "needs review",
    "was as expected",
    "helped",
)
MAX_SENTENCE_LENGTH = (
    max(map(len, SENTENCE_SUBJECTS)) + max(map(len, SENTENCE_PREDICATES)) + len(" . ")
)


def word(sampler: DeterministicSampler, salt: str, num_syllables: int) -> Column:
    return concat(
        *(sampler.choice(f"{salt}/{n}", SYLLABLES) for n in range(num_syllables))
    )


def generate_full_name(sampler: DeterministicSampler) -> Column:
    return initcap(
        concat_ws(" ", word(sampler, "given", 3), word(sampler, "family", 4))
    )


def phone(sampler: DeterministicSampler) -> Column:
    """Generate a phone number with the unassigned country code 999."""
    return concat_ws(
        "-", lit("+999"), sampler.digits("area", 3), sampler.digits("line", 7)
    )


def email(sampler: DeterministicSampler, name: Column) -> Column:
    local_part = lower(translate(name, " ", "."))
    return concat_ws("@", local_part, sampler.choice("domain", RESERVED_MAIL_DOMAINS))


def address(sampler: DeterministicSampler) -> Column:
    """Generate a two-line postal address."""
    return format_string(
        "%d %s %s\n%s, ZZ %s",
        sampler.integer("house", 1, 9999),
        initcap(word(sampler, "street", 2)),
        sampler.choice("street kind", STREET_SUFFIXES),
        initcap(word(sampler, "town", 3)),
        sampler.digits("postcode", 5),
    )


def generate_text(sampler: DeterministicSampler, salt: str, max_length: int) -> Column:
    """Generate one or more sentences totalling at most `max_length` characters."""
    options = [
        f"{subject} {predicate}."
        for subject in SENTENCE_SUBJECTS
        for predicate in SENTENCE_PREDICATES
    ]
    max_sentences = max_length // MAX_SENTENCE_LENGTH
    sentences = array(
        *(sampler.choice(f"{salt}/{n}", options) for n in range(max_sentences))
    )
    num_sentences = sampler.integer(f"{salt}/count", 1, max_sentences).cast("int")
    return array_join(F.slice(sentences, lit(1), num_sentences), " ")
